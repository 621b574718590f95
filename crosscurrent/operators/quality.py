"""Data quality checks for stored tables: date coverage, gaps and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.functions.arithmetic import middle_pair_sum
from crosscurrent.functions.months import month_number, month_start
from crosscurrent.schema import ENTITY_KEYS, Keys
from crosscurrent.sources import api


def coverage(wide: DataFrame, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Return each entity's first and last period, row count and lag in months behind the table's latest period."""
    date_ranges = wide.groupBy(*by).agg(
        F.min("period").alias("first_month"),
        F.max("period").alias("last_month"),
        F.count("*").alias("n_months"),
    )
    latest_month = wide.agg(month_number(F.max("period"))).scalar()
    return date_ranges.withColumn(
        "months_behind", latest_month - month_number("last_month")
    )


def gap_windows(
    long: DataFrame, max_months: int = api.RECORD_CAP, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Find gaps between each series' start and the table's latest period, as windows of at most ``max_months``.

    Gaps are derived from adjacent rows, which avoids building a full calendar of expected months.
    """
    series_cols = [*by, "metric"]
    latest_month = long.agg(month_number(F.max("period"))).scalar()
    gaps = (
        long.select(*series_cols, month_number().alias("month"))
        .withColumn(
            "next_month",
            F.lead("month").over(Window.partitionBy(*series_cols).orderBy("month")),
        )
        .withColumn("gap_end", F.coalesce(F.col("next_month") - 1, latest_month))
        .filter(F.col("gap_end") > F.col("month"))
    )
    first_month = F.col("first")
    last_month = F.least(first_month + max_months - 1, "gap_end")
    return gaps.withColumn(
        "first", F.explode(F.sequence(F.col("month") + 1, "gap_end", F.lit(max_months)))
    ).select(
        *series_cols,
        month_start(first_month).alias("window_start"),
        F.last_day(month_start(last_month)).alias("window_end"),
        (last_month - first_month + 1).alias("n_months"),
        F.col("next_month").isNull().alias("at_end"),
    )


def spikes(
    long: DataFrame, factor: int = 5, reach: int = 3, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Find values at least ``factor`` times above or below the median of the ``reach`` rows on each side.

    A value is never flagged if it has fewer than ``reach`` neighbours or their median isn't positive.
    """
    period_window = Window.partitionBy(*by, "metric").orderBy("period")
    neighbour_values = [
        F.lag("value", offset).over(period_window)
        for offset in range(-reach, reach + 1)
        if offset
    ]
    value = F.col("value")
    neighbours = F.col("neighbours")
    twice_median = F.col("twice_median")
    # The median lies between the min and max, so this prefilter rules out most rows without sorting.
    is_candidate = (value >= factor * F.array_min(neighbours)) | (
        factor * value <= F.array_max(neighbours)
    )
    direction = F.when(2 * value >= factor * twice_median, "high").when(
        2 * factor * value <= twice_median, "low"
    )
    return (
        long.withColumn("neighbours", F.array(*neighbour_values))
        .filter(is_candidate)
        .withColumn("neighbours", F.array_compact(neighbours))
        .withColumn(
            "twice_median",
            F.when(F.size(neighbours) >= reach, middle_pair_sum(neighbours)),
        )
        .select(
            *by,
            "metric",
            "period",
            value,
            (twice_median.cast("double") / 2).alias("neighbour_median"),
            F.when(twice_median > 0, direction).alias("direction"),
        )
        .dropna(subset="direction")
    )
