"""Compute average transaction value, or *ticket size*, which indicates how a channel is used.

Ticket size is always a ratio of sums, never a mean of monthly ratios. ``scale`` converts the units of
value over volume into currency per transaction, and is applied before any rounding.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.functions.arithmetic import compare_ratios, quotient, rounded_quotient
from crosscurrent.functions.months import calendar_year
from crosscurrent.operators.reshape import annual_totals
from crosscurrent.schema import (
    ENTITY_KEYS,
    DEFAULT_CHANNEL_PAIR,
    TICKET_SCALE,
    Keys,
    ChannelPair,
    channel_metric_names,
)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def ticket(channel: str, scale: int = TICKET_SCALE) -> Column:
    """Compute the unrounded ticket size from a row's value and volume."""
    return scale * quotient(F.col(f"{channel}_value"), F.col(f"{channel}_volume"))


def average_ticket(
    wide: DataFrame,
    channels: Sequence[str] = DEFAULT_CHANNEL_PAIR,
    scale: int = TICKET_SCALE,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Return each channel's annual ticket size rounded to whole baht, including partial years."""
    rounded_tickets = [
        rounded_quotient(
            F.col(f"{channel}_value"), F.col(f"{channel}_volume"), scale, 0
        ).alias(f"{channel}_avg_baht")
        for channel in channels
    ]
    return annual_totals(wide, channel_metric_names(channels), by).select(
        *by, "yr", *rounded_tickets
    )


def _complete_years(wide: DataFrame, channels: Sequence[str], by: Keys) -> DataFrame:
    return annual_totals(wide, channel_metric_names(channels), by).filter(
        F.col("n_periods") == 12
    )


def complete_year_tickets(
    wide: DataFrame,
    channels: Sequence[str] = DEFAULT_CHANNEL_PAIR,
    scale: int = TICKET_SCALE,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Return each channel's unrounded ticket size for years with exactly twelve rows."""
    tickets = [ticket(channel, scale).alias(f"{channel}_avg") for channel in channels]
    return _complete_years(wide, channels, by).select(*by, "yr", *tickets)


def _explode_channels(channels: Sequence[str]) -> Column:
    """Return an expression that explodes a wide row into one (``channel``, ``volume``, ``value``) row per channel."""
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(channel).alias("channel"),
                    F.col(f"{channel}_volume").alias("volume"),
                    F.col(f"{channel}_value").alias("value"),
                )
                for channel in channels
            ]
        )
    )


def unmatched_ticket_bias(
    wide: DataFrame,
    channels: Sequence[str] = DEFAULT_CHANNEL_PAIR,
    scale: int = TICKET_SCALE,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Return annual ticket sizes biased by periods that have a value but no volume, or vice versa.

    ``matched_ticket`` uses only periods with both, and ``bias_pct`` is the percentage deviation of ``ticket`` from it.
    """
    volume, value = F.col("volume"), F.col("value")
    yearly_stats = (
        wide.select(*by, calendar_year(), _explode_channels(channels))
        .groupBy(*by, "channel", "yr")
        .agg(
            F.count_if(volume.isNull() != value.isNull()).alias("n_unmatched"),
            (scale * quotient(F.sum(value), F.sum(volume))).alias("ticket"),
            F.sum(F.when(volume.isNotNull(), value)).alias("matched_value"),
            F.sum(F.when(value.isNotNull(), volume)).alias("matched_volume"),
        )
    )
    return (
        yearly_stats.filter(F.col("n_unmatched") > 0)
        .select(
            *by,
            "channel",
            "yr",
            "n_unmatched",
            "ticket",
            ticket("matched", scale).alias("matched_ticket"),
        )
        .withColumn("bias_pct", 100 * (F.try_divide("ticket", "matched_ticket") - 1))
    )


def decompose_value_change(
    wide: DataFrame,
    channels: Sequence[str] = DEFAULT_CHANNEL_PAIR,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Decompose the change in value between consecutive complete years into volume and ticket size effects.

    Each effect is weighted by the two-year mean of the other factor, so they sum to the change with no residual.
    """
    year_window = Window.partitionBy(*by, "channel").orderBy("yr")
    volume = F.col("volume")
    value = F.col("value")
    previous = F.col("before")
    year_pairs = (
        _complete_years(wide, channels, by)
        .select(*by, "yr", _explode_channels(channels))
        .filter((volume > 0) & value.isNotNull())
        .withColumn("size", quotient(value, volume))
        .withColumn(
            "before", F.lag(F.struct("yr", volume, value, "size")).over(year_window)
        )
        .filter(previous["yr"] == F.col("yr") - 1)
    )
    return year_pairs.select(
        *by,
        "channel",
        "yr",
        (value - previous["value"]).alias("value_change"),
        ((volume - previous["volume"]) * (F.col("size") + previous["size"]) / 2).alias(
            "volume_effect"
        ),
        ((volume + previous["volume"]) * (F.col("size") - previous["size"]) / 2).alias(
            "ticket_effect"
        ),
    )


def divergence(
    wide: DataFrame, rivals: ChannelPair = DEFAULT_CHANNEL_PAIR, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Report whether the incumbent's ticket size rose and the challenger's fell in every complete year."""
    year_window = Window.partitionBy(*by).orderBy("yr")
    valid_years = _complete_years(wide, rivals, by)
    for metric in rivals.metrics:
        valid_years = valid_years.filter(F.col(metric) > 0)

    def compare_to_previous(channel: str) -> Column:
        value_col = f"{channel}_value"
        volume_col = f"{channel}_volume"
        previous = F.col("before")
        return compare_ratios(
            (F.col(value_col), F.col(volume_col)),
            (previous[value_col], previous[volume_col]),
        )

    incumbent, challenger = rivals
    yearly_changes = valid_years.withColumn(
        "before", F.lag(F.struct(*rivals.metrics)).over(year_window)
    ).withColumns(
        {
            "ratio": ticket(incumbent) / ticket(challenger),
            "rose": compare_to_previous(incumbent) > 0,
            "fell": compare_to_previous(challenger) < 0,
        }
    )
    return (
        yearly_changes.groupBy(*by)
        .agg(
            F.count("*").alias("n_years"),
            F.min_by("ratio", "yr").alias("first_ratio"),
            F.max_by("ratio", "yr").alias("last_ratio"),
            F.count_if("rose").alias(f"n_{rivals.incumbent}_rises"),
            F.count_if("fell").alias(f"n_{rivals.challenger}_falls"),
            F.bool_and(F.col("rose") & F.col("fell")).alias("always_diverging"),
        )
        .filter(F.col("n_years") >= 2)
    )


def ticket_quantiles(
    wide: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 90, 99),
    channels: Sequence[str] = DEFAULT_CHANNEL_PAIR,
    scale: int = TICKET_SCALE,
) -> DataFrame:
    """Compute approximate quantiles of row-level ticket sizes per year and channel, using mergeable sketches."""
    ticket_cols = [
        F.when(F.col(f"{name}_volume") > 0, ticket(name, scale)).alias(name)
        for name in channels
    ]
    tickets = wide.select(calendar_year(), *ticket_cols).unpivot(
        "yr", list(channels), "channel", "ticket"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        tickets.dropna(subset="ticket")
        .groupBy("yr", "channel")
        .agg(
            F.count("*").alias("n_tickets"),
            F.percentile_approx("ticket", probabilities, _QUANTILE_ACCURACY).alias(
                "all"
            ),
        )
    )
    return quantiles.select("*", F.posexplode("all").alias("index", "ticket")).select(
        "yr",
        "channel",
        F.get(F.lit(list(percentiles)), "index").alias("pct"),
        "n_tickets",
        "ticket",
    )
