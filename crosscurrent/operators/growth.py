"""Growth metrics for series: year-over-year change, base-period indexes and long-run trends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.functions.arithmetic import (
    correlation,
    percent_change,
    quotient,
    rounded_quotient,
)
from crosscurrent.functions.months import calendar_year, covers_all_months, month_start
from crosscurrent.operators.reshape import all_not_null, annual_totals, monthly_totals
from crosscurrent.schema import ENTITY_KEYS, DEFAULT_CHANNEL_PAIR, Keys, ChannelPair


def with_yearly_change(
    yearly: DataFrame, change_cols: dict[str, str], by: Keys, decimals: int = 2
) -> DataFrame:
    """For each ``name: column`` in ``change_cols``, add ``name`` as the percent change from the nearest earlier year."""
    year_window = Window.partitionBy(*by).orderBy("yr")
    lagged = yearly.withColumns(
        {name: F.lag(column).over(year_window) for name, column in change_cols.items()}
    )
    return lagged.withColumns(
        {
            name: rounded_quotient(
                F.col(column) - F.col(name), F.col(name), 100, decimals
            )
            for name, column in change_cols.items()
        }
    )


def annual_growth(
    wide: DataFrame,
    channels: Sequence[str] = DEFAULT_CHANNEL_PAIR,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Compute each channel's annual volume and year-over-year growth.

    Partial years are included and their growth is misleading; use ``months_in_year`` to identify them.
    """
    renames = {f"{channel}_volume": f"{channel}_vol" for channel in channels}
    yearly = annual_totals(wide, list(renames), by).withColumnsRenamed(
        {**renames, "n_periods": "months_in_year"}
    )
    with_growth = with_yearly_change(
        yearly, {f"{channel}_yoy_pct": f"{channel}_vol" for channel in channels}, by
    )
    metric_cols = [
        f"{channel}_{suffix}" for channel in channels for suffix in ("vol", "yoy_pct")
    ]
    return with_growth.select(*by, "yr", "months_in_year", *metric_cols)


def with_volume_index(
    wide: DataFrame,
    channels: Sequence[str] = DEFAULT_CHANNEL_PAIR,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Add a volume index for each channel, null in periods where any channel's volume is missing.

    The first period with all volumes is the base (100), so series in different units can be compared.
    """
    volumes = {f"{channel}_idx": F.col(f"{channel}_volume") for channel in channels}
    has_all_volumes = all_not_null([f"{channel}_volume" for channel in channels])
    entity_window = (
        Window.partitionBy(*by)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    base_volumes = {
        name: F.first(F.when(has_all_volumes, volume), ignorenulls=True).over(
            entity_window
        )
        for name, volume in volumes.items()
    }
    return wide.withColumns(base_volumes).withColumns(
        {
            name: F.when(has_all_volumes, rounded_quotient(volume, F.col(name), 100, 1))
            for name, volume in volumes.items()
        }
    )


def volume_index(
    wide: DataFrame,
    channels: Sequence[str] = DEFAULT_CHANNEL_PAIR,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Return volume indexes for the periods in which every channel has a volume."""
    complete_periods = wide.filter(
        all_not_null([f"{channel}_volume" for channel in channels])
    )
    return with_volume_index(complete_periods, channels, by).select(
        *by, "period", *[f"{channel}_idx" for channel in channels]
    )


def like_for_like(
    wide: DataFrame,
    channels: Sequence[str] = DEFAULT_CHANNEL_PAIR,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Compute year-over-year volume growth per channel, using only the months present in both years."""
    monthly = monthly_totals(wide, [f"{channel}_volume" for channel in channels], by)
    with_prior = _with_prior_year(
        monthly, F.struct(*[f"{channel}_volume" for channel in channels]), by
    )

    def aggregate_matched_months(channel: str) -> Column:
        current = F.col(f"{channel}_volume")
        prior = F.col(f"year_before.{channel}_volume")
        return F.struct(
            F.lit(channel).alias("channel"),
            F.count_if(current.isNotNull() & prior.isNotNull()).alias("n_months"),
            F.sum(F.when(prior.isNotNull(), current)).alias("volume"),
            F.sum(F.when(current.isNotNull(), prior)).alias("previous_volume"),
        )

    yearly = with_prior.groupBy(*by, calendar_year(month_start("month"))).agg(
        F.array(*map(aggregate_matched_months, channels)).alias("channels")
    )
    growth = percent_change(F.col("volume"), F.col("previous_volume"))
    return (
        yearly.select(*by, "yr", F.inline("channels"))
        .filter(F.col("n_months") > 0)
        .select(
            *by,
            "channel",
            "yr",
            "n_months",
            "volume",
            "previous_volume",
            growth.alias("growth_pct"),
        )
    )


def _with_prior_year(monthly: DataFrame, values: Column, by: Keys) -> DataFrame:
    """Add ``year_before``: ``values`` from exactly twelve months earlier, or null if that month has no row."""
    same_month_window = Window.partitionBy(*by, F.pmod("month", F.lit(12))).orderBy(
        "month"
    )
    has_prior_year = F.lag("month").over(same_month_window) == F.col("month") - 12
    return monthly.withColumn(
        "year_before", F.when(has_prior_year, F.lag(values).over(same_month_window))
    )


def full_year_totals(df: DataFrame, column: str, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Sum ``column`` into ``total`` for each year with a non-null value in all twelve months."""
    grouped = df.filter(F.col(column).isNotNull()).groupBy(*by, calendar_year())
    return (
        grouped.agg(F.sum(column).alias("total"), covers_all_months().alias("full"))
        .filter(F.col("full"))
        .drop("full")
    )


def full_year_growth(df: DataFrame, column: str, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Compute ``change_pct`` for each full year that directly follows a full year with a positive total."""
    year_window = Window.partitionBy(*by).orderBy("yr")
    previous_total = F.when(
        F.lag("yr").over(year_window) == F.col("yr") - 1,
        F.lag("total").over(year_window),
    )
    return (
        full_year_totals(df, column, by)
        .withColumn("previous_total", previous_total)
        .filter(F.col("previous_total") > 0)
        .withColumn(
            "change_pct", percent_change(F.col("total"), F.col("previous_total"))
        )
    )


def long_run_change(long: DataFrame, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Compute each series' total change and CAGR from its first full year to its last, and its peak year."""
    series_cols = [*by, "metric"]
    summary = (
        full_year_totals(long, "value", series_cols)
        .groupBy(*series_cols)
        .agg(
            F.min("yr").alias("first_yr"),
            F.max("yr").alias("last_yr"),
            F.min_by("total", "yr").alias("first_total"),
            F.max_by("total", "yr").alias("last_total"),
            F.max_by("yr", F.struct("total", -F.col("yr"))).alias("peak_yr"),
        )
    )
    first = F.col("first_total")
    last = F.col("last_total")
    n_years = F.col("last_yr") - F.col("first_yr")
    return summary.filter(n_years > 0).select(
        *summary.drop("peak_yr").columns,
        F.when(first > 0, percent_change(last, first)).alias("change_pct"),
        F.when(
            (first > 0) & (last >= 0),
            100 * (F.pow(quotient(last, first), 1 / n_years) - 1),
        ).alias("annual_pct"),
        "peak_yr",
    )


def trailing_year(long: DataFrame, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Compute trailing twelve-month totals, null if any month is missing, and their year-over-year growth.

    Totals are differences of one exact running sum, which is cheaper than summing every window frame.
    """
    series_cols = [*by, "metric"]
    month_window = Window.partitionBy(*series_cols).orderBy("month")
    monthly = monthly_totals(long, ["value"], series_cols).withColumn(
        "running", F.sum("value").over(month_window)
    )

    def trailing_total(months_ago: int) -> Column:
        is_contiguous = F.lag("month", months_ago + 11).over(month_window) == F.col(
            "month"
        ) - (months_ago + 11)
        running_total = (
            F.lag("running", months_ago).over(month_window)
            if months_ago
            else F.col("running")
        )
        return F.when(
            is_contiguous,
            running_total - F.lag("running", months_ago + 12, 0).over(month_window),
        )

    totals = monthly.select(
        *series_cols,
        month_start("month").alias("period"),
        F.col("value").alias("month_total"),
        F.count("*").over(month_window.rangeBetween(-11, 0)).alias("n_months"),
        trailing_total(0).alias("trailing_total"),
        trailing_total(12).alias("earlier_total"),
    )
    growth = percent_change(F.col("trailing_total"), F.col("earlier_total"))
    return totals.withColumn("growth_pct", growth).drop("earlier_total")


def volume_correlation(
    wide: DataFrame,
    rivals: ChannelPair = DEFAULT_CHANNEL_PAIR,
    min_months: int = 12,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Compute the correlation of two channels' log volumes, in levels and in twelve-month changes.

    Opposite trends alone make the levels correlate. Only the changes show whether one channel
    falls faster when the other rises faster, and neither implies causation.
    """
    incumbent, challenger = (F.col(name) for name in rivals.volumes)
    positive_months = monthly_totals(wide, rivals.volumes, by).filter(
        (incumbent > 0) & (challenger > 0)
    )
    log_volumes = _with_prior_year(
        positive_months, F.array(incumbent, challenger), by
    ).select(
        *by,
        F.log(incumbent).alias("x"),
        F.log(challenger).alias("y"),
        F.log(quotient(incumbent, F.col("year_before")[0])).alias("dx"),
        F.log(quotient(challenger, F.col("year_before")[1])).alias("dy"),
    )
    return (
        log_volumes.groupBy(*by)
        .agg(
            F.count("*").alias("n_months"),
            correlation(F.col("x"), F.col("y")).alias("level_corr"),
            F.count("dx").alias("n_changes"),
            F.when(
                F.count("dx") >= min_months, correlation(F.col("dx"), F.col("dy"))
            ).alias("change_corr"),
        )
        .filter(F.col("n_months") >= min_months)
    )
