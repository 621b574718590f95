"""Validate query results against reference SQL, brute-force implementations or invariant checks."""

import math
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from crosscurrent.queries.statements import get_query_sql, with_shared_views
from crosscurrent.schema import SCHEMAS
from tests import brute_force, guarantees

ARCHIVE_TABLES = (
    "raw_files",
    "metric_registry",
    "metric_units",
    "series_list",
    "search_keywords",
    "api_replies",
)
ARCHIVE_TABLES += ("catalog_responses",)


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return pa.table(conn.sql(statement))


@cache
def archive_rows(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in ARCHIVE_TABLES
    }


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing floats with a 1e-9 tolerance and other values exactly."""

    def sort_key(row):
        return [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"\n got    {row}\n wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_query_result(query, result: pa.Table, folder: str) -> None:
    name = query.__name__
    if statement := get_query_sql(query):
        expected = run_sql(folder, statement)
        assert [(f.name, f.type) for f in result.schema] == [
            (f.name, f.type) for f in expected.schema
        ]
        assert_same_rows(to_tuples(result), to_tuples(expected))
    elif hasattr(guarantees, name):
        getattr(guarantees, name)(
            result.to_pandas(),
            lambda sql: run_sql(folder, with_shared_views(sql)).to_pandas(),
        )
    else:
        rows = to_tuples(result)
        if name in ("ingest_raw_archive", "archive_compaction"):
            rows = [
                (
                    row
                    if row[1] == "kept"
                    else (*row[:-1], brute_force.normalize_json(row[-1]))
                )
                for row in rows
            ]
        assert_same_rows(rows, getattr(brute_force, name)(archive_rows(folder)))
