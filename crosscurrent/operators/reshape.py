"""Reshape data between long and wide formats, and aggregate it by month and year."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscurrent.functions.months import calendar_year, month_number
from crosscurrent.operators.cleaning import figure_keys
from crosscurrent.operators.hot_keys import (
    MAX_BROADCAST_KEYS,
    repartition_and_group,
    join_salted,
)
from crosscurrent.schema import ENTITY_KEYS, Keys
from crosscurrent.sources.scratch import checkpoint


def sum_columns(columns: Sequence[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to Parquet scans."""
    return reduce(and_, map(F.isnotnull, columns))


def repartition_by_series(table: DataFrame, by: Keys) -> DataFrame:
    """Repartition by the series keys so that downstream aggregations and windows share one shuffle.

    Use only for the long and wide tables, where the date range bounds the size of a series. With about
    one row per month, pre-aggregating by month would add a second shuffle without reducing the data.
    """
    return table.repartition(*by) if by else table


def to_wide(
    long: DataFrame, metrics: Sequence[str], by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Pivot to one row per period and one column per given metric. Missing values stay null; no months are added.

    ``long`` must be deduplicated by figure key. Conditional aggregation takes one shuffle; ``pivot`` takes two.
    """
    columns = [
        F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(metric)
        for metric in metrics
    ]
    return (
        long.filter(F.col("metric").isin(*metrics)).groupBy(*by, "period").agg(*columns)
    )


def to_long(
    wide: DataFrame, metrics: Sequence[str], by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Unpivot the given metric columns to one row per non-null value."""
    metric_structs = [
        F.struct(F.lit(metric).alias("metric"), F.col(metric).alias("value"))
        for metric in metrics
    ]
    return wide.select(*by, "period", F.inline(F.array(*metric_structs))).dropna(
        subset="value"
    )


def monthly_totals(
    table: DataFrame, columns: Sequence[str], by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Sum columns per numbered calendar ``month``. The result stays partitioned by ``by``."""
    return (
        repartition_by_series(table, by)
        .groupBy(*by, month_number().alias("month"))
        .agg(*sum_columns(columns))
    )


def annual_totals(
    table: DataFrame, columns: Sequence[str], by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Sum columns per calendar year. ``n_periods`` is the row count, which identifies partial years."""
    return table.groupBy(*by, calendar_year()).agg(
        F.count("*").alias("n_periods"), *sum_columns(columns)
    )


def series_annual_totals(long: DataFrame, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Return ``n_periods`` and ``total`` for each series and year in a long table."""
    return annual_totals(long, ["value"], [*by, "metric"]).withColumnRenamed(
        "value", "total"
    )


def union_sources(
    sources: Mapping[str, DataFrame], by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Union long tables and deduplicate by figure key and value.

    ``in_NAME`` flags the sources that contain the row. ``n_values`` counts the figure's distinct values,
    so anything above 1 indicates a conflict.
    """
    keys = figure_keys(by)
    source_masks = {name: 1 << index for index, name in enumerate(sources)}
    tagged_dfs = [
        df.select(*keys, "value", F.lit(source_masks[name]).alias("found"))
        for name, df in sources.items()
    ]
    unioned = reduce(DataFrame.unionByName, tagged_dfs)
    deduplicated = checkpoint(
        repartition_and_group(unioned, [*keys, "value"]).agg(
            F.bit_or("found").alias("found")
        )
    )
    conflicts = checkpoint(
        deduplicated.groupBy(*keys)
        .agg(F.count("*").alias("n_values"))
        .filter(F.col("n_values") > 1)
    )
    join_hint = "merge" if conflicts.count() > MAX_BROADCAST_KEYS else "broadcast"
    return join_salted(
        deduplicated, conflicts, keys, "n_values", "left", hint=join_hint
    ).select(
        *keys,
        "value",
        *[
            (F.col("found").bitwiseAND(mask) > 0).alias(f"in_{name}")
            for name, mask in source_masks.items()
        ],
        F.coalesce("n_values", F.lit(1)).alias("n_values"),
    )
