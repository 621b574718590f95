"""Parse, validate and deduplicate fetched records into figures, one per entity, metric and period.

A figure may have been fetched any number of times. Deduplication takes the minimum of a sort-key
struct, which is partially aggregated map-side, so no task ever holds all the records of one figure.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscurrent.functions.cells import (
    parse_period,
    parse_value,
    passes_fast_validation,
)
from crosscurrent.operators.hot_keys import repartition_and_group
from crosscurrent.schema import ENTITY_KEYS, Keys


def figure_keys(by: Keys = ENTITY_KEYS) -> list[str]:
    """Return the key columns that identify a figure."""
    return [*by, "metric", "period"]


def parse_records(records: DataFrame) -> DataFrame:
    """Add parsed ``period`` and ``value`` columns (null if invalid) and a ``reject_reason`` for invalid records."""
    parsed = F.struct(
        parse_period(F.col("period_raw")).alias("period"),
        parse_value(F.col("value_raw")).alias("value"),
    )
    invalid_period = F.col("period").isNull()
    invalid_value = F.col("value").isNull()
    reason = (
        F.when(invalid_period & invalid_value, "both")
        .when(invalid_period, "period")
        .when(invalid_value, "value")
    )
    # The generator blocks predicate pushdown. With a plain projection, each pushed filter would re-parse the cells.
    return records.select("*", F.inline(F.array(parsed))).withColumn(
        "reject_reason", reason
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Return the records whose ``period`` and ``value`` both parse, with those columns added."""
    return (
        parse_records(records).dropna(subset=["period", "value"]).drop("reject_reason")
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the distinct invalid records with their raw cells, any parsed values and the ``reject_reason``."""
    reject_candidates = records.filter(
        ~passes_fast_validation(F.col("period_raw"), F.col("value_raw"))
    )
    return parse_records(reject_candidates).dropna(subset="reject_reason").distinct()


def file_order_key() -> Column:
    """Return a struct that sorts valid records by file name, then position."""
    return F.struct("source", "pos", "value")


def latest_fetch_order_key() -> Column:
    """Return a struct that sorts valid records by fetch date descending, then in file order."""
    return F.struct(
        (-F.unix_date("fetched_at")).alias("age"),
        "source",
        "pos",
        "value",
        "fetched_at",
    )


def keep_first(valid: DataFrame, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Deduplicate to each figure's first record in file order. Later files fill gaps but never overwrite values."""
    keys = figure_keys(by)
    deduplicated = repartition_and_group(valid, keys).agg(
        F.min(file_order_key()).alias("kept")
    )
    return deduplicated.select(*keys, "kept.value", "kept.source", "kept.pos")


def keep_latest(
    valid: DataFrame, by: Keys = ENTITY_KEYS, origin: Keys = ()
) -> DataFrame:
    """Deduplicate to each figure's latest fetch, so revisions apply. ``origin`` may add ``source`` and ``pos``."""
    keys = figure_keys(by)
    deduplicated = repartition_and_group(valid, keys).agg(
        F.min(latest_fetch_order_key()).alias("kept")
    )
    return deduplicated.select(
        *keys, "kept.value", "kept.fetched_at", *[f"kept.{name}" for name in origin]
    )


def keep_first_with_reject_counts(
    records: DataFrame, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Deduplicate like ``keep_first`` and, in the same pass, count each series' rejects as ``n_dropped`` in a null-period row."""
    keys = figure_keys(by)
    parsed = parse_records(records).withColumn(
        "period", F.when(F.isnull("reject_reason"), F.col("period"))
    )
    return repartition_and_group(parsed, keys).agg(
        F.min(file_order_key())["value"].alias("value"),
        F.count_if(F.isnull("period")).alias("n_dropped"),
    )


def keep_first_with_duplicate_counts(
    valid: DataFrame, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Deduplicate like ``keep_first`` and add each figure's ``n_duplicates``. A redelivered record counts once."""
    keys = figure_keys(by)
    distinct_records = valid.select(*keys, "source", "pos", "value").distinct()
    deduplicated = distinct_records.groupBy(*keys).agg(
        F.min(file_order_key()).alias("kept"), (F.count("*") - 1).alias("n_duplicates")
    )
    return deduplicated.select(
        *keys, "kept.value", "kept.source", "kept.pos", "n_duplicates"
    )
