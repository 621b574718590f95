"""Helpers for building small test inputs and inspecting job outputs."""

import re
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from crosscurrent.schema import SCHEMAS
from crosscurrent.sources.tables import Table
from tests import awkward


def table(spark, name: str, rows) -> DataFrame:
    """Build a DataFrame with the named schema from tuples, accepting ISO strings for dates and numbers for decimals."""
    parser_by_type = {
        "date": date.fromisoformat,
        "timestamp_ntz": datetime.fromisoformat,
        "decimal(28,6)": Decimal,
    }
    parsers = [
        parser_by_type.get(column.split()[1]) for column in SCHEMAS[name].split(", ")
    ]
    typed_rows = [
        [
            parser(str(value)) if parser and value is not None else value
            for parser, value in zip(parsers, row)
        ]
        for row in rows
    ]
    return spark.createDataFrame(
        awkward.to_arrow_table(name, typed_rows), SCHEMAS[name]
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*(columns or df.columns))
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_published(spark, path) -> DataFrame:
    return Table(spark, str(path)).read()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, including subqueries."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^(.*)\+- == Initial Plan ==\n(\1 .*\n?)*", "", plan)


@contextmanager
def configured(spark, settings):
    """Set ``spark.sql`` options for a ``with`` block and unset them on exit."""
    for key, value in settings.items():
        spark.conf.set(f"spark.sql.{key}", value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(f"spark.sql.{key}")


@contextmanager
def stop_at_commit(table_name: str, after: int = 0):
    """Allow ``after`` commits to the named table, then inject a failure before the next and expect the job to raise."""
    original_commit = Table._commit
    allowed_commits = iter(range(after))

    def commit_or_fail(self, *args):
        if self.path.endswith(f"/{table_name}") and next(allowed_commits, None) is None:
            raise InterruptedError("stopped on purpose")
        return original_commit(self, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Table, "_commit", commit_or_fail)
        yield
