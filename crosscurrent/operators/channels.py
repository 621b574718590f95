"""Compare all payment channels after converting their figures to transactions and baht.

``metric_units`` is a small, static lookup table of what each metric measures and in which unit.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.functions.arithmetic import quotient
from crosscurrent.functions.months import calendar_year
from crosscurrent.schema import ENTITY_KEYS, Keys

_PAIR_SCHEMA = "struct<challenger:string,incumbent:string,n_common:bigint,n_ahead:bigint,first_ahead:date,ahead_now:boolean>"

# Amounts can have 47 digits but decimal precision is capped at 38, so they are stored exactly as high * _SPLIT_BASE + low.
_SPLIT_BASE = 10**8


def _convert_to_base_units(long: DataFrame, metric_units: DataFrame) -> DataFrame:
    """Add each figure's amount in base units, split into ``high`` and ``low`` columns."""
    high = F.expr(f"value div {_SPLIT_BASE}").cast("decimal(14,0)") * F.col(
        "unit_factor"
    )
    low = (F.col("value") % _SPLIT_BASE).cast("decimal(14,6)") * F.col("unit_factor")
    return long.join(metric_units, "metric").withColumns({"high": high, "low": low})


def _sum_amount_parts(column: str, label: str) -> Column:
    """Sum ``high`` and ``low`` into a struct over the rows where ``column`` equals ``label``."""
    return F.struct(
        *[
            F.sum(F.when(F.col(column) == label, F.col(part))).alias(part)
            for part in ("high", "low")
        ]
    )


def _combine_amount_parts(high: Column, low: Column) -> Column:
    """Combine the parts into a double with the exact sign, using decimal addition wherever they could cancel."""
    exact = (high.try_cast("decimal(23,0)") * _SPLIT_BASE).cast("decimal(37,6)") + low
    return F.coalesce(exact.cast("double"), high.cast("double") * _SPLIT_BASE + low)


def channel_mix(
    long: DataFrame, metric_units: DataFrame, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Return each channel's yearly transactions, baht, average transaction value and shares of the entity's totals."""
    totals = (
        _convert_to_base_units(long, metric_units)
        .groupBy(*by, calendar_year(), "channel")
        .agg(
            *[
                _sum_amount_parts("measure_kind", kind).alias(kind)
                for kind in ("volume", "value")
            ]
        )
    )
    year_window = Window.partitionBy(*by, "yr")

    def channel_total(kind: str) -> Column:
        return _combine_amount_parts(F.col(f"{kind}.high"), F.col(f"{kind}.low"))

    def share_pct(kind: str) -> Column:
        entity_total = _combine_amount_parts(
            F.sum(f"{kind}.high").over(year_window),
            F.sum(f"{kind}.low").over(year_window),
        )
        return (100 * quotient(channel_total(kind), entity_total)).alias(
            f"{kind}_share_pct"
        )

    return totals.select(
        *by,
        "yr",
        "channel",
        channel_total("volume").alias("transactions"),
        channel_total("value").alias("baht"),
        quotient(channel_total("value"), channel_total("volume")).alias("avg_baht"),
        share_pct("volume"),
        share_pct("value"),
    )


def pair_crossovers(
    long: DataFrame, metric_units: DataFrame, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """For each ordered channel pair, report how often the challenger led by baht value and when it first did.

    Channels are pivoted to columns and pairs are computed as aggregates, so the data is reduced to
    one row per entity before it is exploded by pair.
    """
    value_units = metric_units.filter(F.col("measure_kind") == "value")
    channels = sorted({row.channel for row in value_units.select("channel").collect()})
    pairs = {
        f"pair_{index}": pair for index, pair in enumerate(combinations(channels, 2))
    }
    amounts = {channel: _sum_amount_parts("channel", channel) for channel in channels}

    def compare_amounts(left: Column, right: Column) -> Column:
        return F.signum(
            _combine_amount_parts(
                left["high"] - right["high"], left["low"] - right["low"]
            )
        ).cast("int")

    def aggregate_pair(pair_col: str, sign: int) -> Column:
        agg_exprs = (
            f"count({pair_col})",
            f"count_if({pair_col} = {sign})",
            f"min(if({pair_col} = {sign}, period, null))",
            f"max_by({pair_col}, if({pair_col} is null, null, period)) = {sign}",
        )
        return F.struct(*map(F.lit, pairs[pair_col][::sign]), *map(F.expr, agg_exprs))

    comparisons = F.struct(
        *[
            compare_amounts(amounts[left], amounts[right]).alias(pair_col)
            for pair_col, (left, right) in pairs.items()
        ]
    )
    period_comparisons = (
        _convert_to_base_units(long, value_units)
        .groupBy(*by, "period")
        .agg(comparisons.alias("leads"))
    )
    pair_stats = F.array(
        *[aggregate_pair(pair_col, sign) for pair_col in pairs for sign in (1, -1)]
    ).cast(f"array<{_PAIR_SCHEMA}>")
    entity_stats = (
        period_comparisons.select(*by, "period", "leads.*")
        .groupBy(*by)
        .agg(pair_stats.alias("pairs"))
    )
    return entity_stats.select(*by, F.inline_outer("pairs")).filter(
        F.col("n_common") > 0
    )
