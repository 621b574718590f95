"""Locate records in archived responses and extract them using each series' field names.

A series' period and value field names, or *keys*, are inferred from the first record of its first
file with records. They are known only after all files are scanned, so the scan keeps every
candidate field and Spark selects the right two after a join. This avoids decoding any file twice.
"""

from collections import Counter
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscurrent.functions.payloads import (
    PERIOD_KEYWORD,
    VALUE_KEYWORD,
    Layout,
    extract_candidate_key_cells,
    find_key,
    locate_records,
)
from crosscurrent.operators.envelopes import read_envelopes
from crosscurrent.operators.hot_keys import join_salted
from crosscurrent.operators.ownership import is_candidate_file, match_files_to_series
from crosscurrent.schema import ENTITY_KEYS, Keys
from crosscurrent.sources.scratch import checkpoint

_SCAN_COLUMNS = "outcome string, record_path string, n_records bigint, period_key string, value_key string"


def _scan(
    files: DataFrame, columns_ddl: str, extract_details: Callable[[list], dict]
) -> DataFrame:
    def summarize_file(envelope: dict, text: str) -> Iterator[dict]:
        path, records = locate_records(envelope["data"])
        if not records:
            yield {"outcome": "none", "n_records": 0}
            return
        keys = {
            "period_key": find_key(records[0], PERIOD_KEYWORD),
            "value_key": find_key(records[0], VALUE_KEYWORD),
        }
        yield {
            "outcome": "found",
            "record_path": path,
            "n_records": len(records),
            **keys,
            **extract_details(records),
        }

    return read_envelopes(
        files,
        summarize_file,
        columns_ddl,
        unreadable={"outcome": "unreadable", "n_records": 0},
    )


def scan_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its record path, record count and the keys of its first record.

    ``outcome`` is ``found``, ``none`` or ``unreadable``.
    """
    return _scan(files, _SCAN_COLUMNS, lambda records: {})


def scan_cells(files: DataFrame) -> DataFrame:
    """Scan like ``scan_files``, adding ``cells``: a map from each candidate key to its runs of raw text values."""
    columns_ddl = f"{_SCAN_COLUMNS}, cells map<string,array<struct<skipped:int,texts:array<string>>>>"
    return _scan(
        files,
        columns_ddl,
        lambda records: {"cells": list(extract_candidate_key_cells(records).items())},
    )


def scan_with_layout(files: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per file with the raw ``records`` read using ``layout``, or an ``issue`` if there are none."""

    def read_records(envelope: dict, text: str) -> Iterator[dict]:
        records = layout.read(envelope["data"])
        yield {"records": records} if records else {"issue": "no_declared_path"}

    columns_ddl = (
        "issue string, records array<struct<period_raw:string,value_raw:string>>"
    )
    return read_envelopes(
        files, read_records, columns_ddl, unreadable={"issue": "unreadable"}
    )


def _scan_layouts(files: DataFrame) -> DataFrame:
    """Scan like ``scan_files``, adding ``layouts``: the record count for each combination of field names."""

    def count_layouts(records: list) -> dict:
        return {
            "layouts": list(
                Counter(
                    tuple(record) for record in records if type(record) is dict
                ).items()
            )
        }

    return _scan(
        files,
        f"{_SCAN_COLUMNS}, layouts array<struct<names:array<string>,n:bigint>>",
        count_layouts,
    )


def has_keys() -> Column:
    """Return whether both ``period_key`` and ``value_key`` are non-null."""
    return F.col("period_key").isNotNull() & F.col("value_key").isNotNull()


def file_issue() -> Column:
    """Return the reason a scanned file has no records, or null if it has any."""
    return F.when(F.col("outcome") == "unreadable", "unreadable").when(
        F.col("outcome") == "none", "no_records"
    )


def summarize_series(series_files: DataFrame, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Aggregate scanned files by series to get its keys, record count and number of files with records."""
    has_records = F.col("outcome") == "found"
    file_keys = F.struct(
        F.col("file_name").alias("first_file"), "period_key", "value_key"
    )
    summary = series_files.groupBy(*by, "metric").agg(
        F.min(F.when(has_records, file_keys)).alias("first"),
        F.count_if(has_records).alias("n_files"),
        F.sum("n_records").alias("n_records"),
    )
    return summary.select(*by, "metric", "first.*", "n_files", "n_records")


def structural_issues(
    series_files: DataFrame,
    summary: DataFrame,
    registry: DataFrame,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Return every issue that prevents a series from loading, with the file that caused it.

    ``issue`` is ``no_files``, ``unreadable``, ``no_records`` or ``no_keys``.
    """
    series_cols = [*by, "metric"]
    file_issues = series_files.select(
        *series_cols, file_issue().alias("issue"), "file_name"
    )
    issue = F.when(F.col("n_files").isNull(), "no_files").when(
        (F.col("n_files") > 0) & ~has_keys(), "no_keys"
    )
    registered = (
        registry.select(*series_cols).distinct().join(summary, series_cols, "left")
    )
    series_issues = registered.select(
        *series_cols, issue.alias("issue"), F.col("first_file").alias("file_name")
    )
    return file_issues.unionByName(series_issues).dropna(subset="issue")


def flatten(keyed_files: DataFrame, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Explode each row's ``cells`` into one row per raw record, using that row's period and value keys."""

    def null_array(count: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("string"), count.cast("int"))

    def expand_runs(field: str) -> Column:
        runs = F.try_element_at("cells", F.col(f"{field}_key"))
        values = F.flatten(
            F.transform(
                runs, lambda run: F.concat(null_array(run["skipped"]), run["texts"])
            )
        )
        return F.coalesce(values, null_array(F.lit(0))).alias(f"{field}_raw")

    # arrays_zip pads to the longest array, so records after the last run still get a row.
    records = F.arrays_zip("period_raw", "value_raw", null_array(F.col("n_records")))
    return (
        keyed_files.filter(has_keys())
        .select(
            *by,
            "metric",
            F.col("file_name").alias("source"),
            "n_records",
            expand_runs("period"),
            expand_runs("value"),
        )
        .select(*by, "metric", "source", F.posexplode(records).alias("pos", "record"))
        .select(*by, "metric", "source", "pos", "record.period_raw", "record.value_raw")
    )


def with_series_keys(
    series_files: DataFrame, summary: DataFrame, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Join the files of each series in ``summary`` to that series' period and value keys.

    The join on series may be skewed, so it carries only file names. Cells are added later by a
    join on file name, which has no hot keys.
    """
    series_cols = [*by, "metric"]
    series_keys = summary.select(*series_cols, "period_key", "value_key", "n_files")
    return join_salted(
        series_files.select(*series_cols, "file_name"),
        series_keys,
        series_cols,
        "n_files",
    ).drop("n_files")


def extract_series_records(
    scanned_files: DataFrame, keyed_files: DataFrame, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Extract the raw records of the files returned by ``with_series_keys``."""
    return flatten(
        scanned_files.select("file_name", "n_records", "cells").join(
            keyed_files, "file_name"
        ),
        by,
    )


def detect_field_drift(
    files: DataFrame, registry: DataFrame, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Return each series' keys, with counts of files that use different keys and records a load would drop."""
    series_cols = [*by, "metric"]
    nonempty_files = (
        _scan_layouts(files.filter(is_candidate_file()))
        .filter(F.col("outcome") == "found")
        .drop("record_path")
    )
    series_files = checkpoint(
        match_files_to_series(files, registry, by)
        .drop("prefix")
        .join(nonempty_files, "file_name")
    )
    summary = summarize_series(series_files, by)
    keys = F.array("period_key", "value_key")

    def add_matching_count(acc: Column, layout: Column) -> Column:
        return acc + F.when(
            F.size(F.array_except(keys, layout["names"])) == 0, layout["n"]
        ).otherwise(0)

    file_layouts = series_files.select(
        *series_cols, "file_name", keys.alias("own_keys"), "layouts"
    )
    joined = join_salted(file_layouts, summary, series_cols, "n_files")
    n_records_with_keys = F.sum(
        F.aggregate("layouts", F.lit(0).cast("long"), add_matching_count)
    )
    return joined.groupBy(summary.columns).agg(
        F.count_if(F.col("own_keys") != keys).alias("n_drifted_files"),
        (F.col("n_records") - n_records_with_keys).alias("n_records_lacking"),
    )
