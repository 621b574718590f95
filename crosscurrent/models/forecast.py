"""Forecast a year of monthly volumes from all prior years.

Each series is modelled on a log scale with a level, annual growth and monthly seasonality. All three use
medians for robustness to outliers such as a misplaced decimal point. Growth slows as a channel matures,
so it is damped by the fraction of growth that persisted between the last two years, across entities.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.functions.arithmetic import array_median
from crosscurrent.functions.months import first_month_number, month_start
from crosscurrent.operators.reshape import monthly_totals
from crosscurrent.schema import ENTITY_KEYS, DEFAULT_CHANNEL_PAIR, Keys
from crosscurrent.sources.scratch import checkpoint

# Fallback growth damping factor, used when no series is long enough to estimate it.
_DEFAULT_PERSISTENCE = 0.8


def forecast_volumes(
    wide: DataFrame,
    year: int,
    channels: Sequence[str] = DEFAULT_CHANNEL_PAIR,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Forecast the twelve months of ``year`` for each series with a positive volume in every month of the prior year.

    ``baseline`` is the same month a year earlier. ``actual`` is included where known but is never used for fitting.
    """
    fits = checkpoint(_fit_series(wide, year, channels, by))
    growth = F.col("growth")
    previous_growth = F.col("earlier_growth")
    growth_ratio = F.try_divide(
        F.sum(F.signum(previous_growth) * growth), F.sum(F.abs(previous_growth))
    )
    persistence = F.greatest(
        F.lit(0.0),
        F.least(
            F.lit(1.0), F.nvl(F.round(growth_ratio, 2), F.lit(_DEFAULT_PERSISTENCE))
        ),
    )
    # Small enough to broadcast: one row per channel.
    damping = F.broadcast(fits.groupBy("channel").agg(persistence.alias("persistence")))
    years_ahead = (F.col("month_no") + 6.5) / 12
    return (
        fits.join(damping, "channel")
        .select("*", F.inline("months"))
        .select(
            *by,
            "channel",
            month_start(first_month_number(year) + F.col("month_no")).alias("period"),
            F.exp(
                F.col("level")
                + F.col("season")
                + F.col("persistence") * growth * years_ahead
            ).alias("forecast"),
            "actual",
            "baseline",
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the approximate median relative error of the forecast and baseline per channel, over positive actuals."""
    actual = F.col("actual").cast("double")
    errors = [
        F.percentile_approx(F.abs(F.col(name) / actual - 1), 0.5).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return (
        forecasts.filter(actual > 0)
        .groupBy("channel")
        .agg(F.count("*").alias("n_months"), *errors)
    )


def _median(values: Column) -> Column:
    return array_median(F.collect_list(values))


def _fit_series(
    wide: DataFrame, year: int, channels: Sequence[str], by: Keys
) -> DataFrame:
    """Return one row per series with its mid-year level, last two annual growth rates and twelve monthly records."""
    series_keys = [*by, "channel"]
    history = wide.filter(F.col("period") <= f"{year:04}-12-31")
    volumes = [
        F.struct(F.lit(name).alias("channel"), F.col(f"{name}_volume").alias("volume"))
        for name in channels
    ]
    t, y = F.col("t"), F.col("y")
    monthly = (
        monthly_totals(history, [f"{name}_volume" for name in channels], by)
        .select(
            *by,
            (F.col("month") - first_month_number(year)).alias("t"),
            F.inline(F.array(*volumes)),
        )
        .withColumn("y", F.when((t < 0) & (F.col("volume") > 0), F.log("volume")))
    )
    trend_window = Window.partitionBy(*series_keys).orderBy(t).rangeBetween(-6, 6)
    detrended = monthly.withColumn(
        "swing",
        F.when(F.count(y).over(trend_window) == 13, y - F.avg(y).over(trend_window)),
    )

    def lag_by_years(years: int, column: str) -> Column:
        return F.max(F.when(F.floor(t / 12) == -years, F.col(column)))

    # Seasonal estimates based on few years are mostly noise, so shrink them towards zero.
    seasonal = F.zeroifnull(
        _median(F.col("swing")) * F.count("swing") / (F.count("swing") + 1)
    )
    months = detrended.groupBy(
        *series_keys, F.pmod(t, F.lit(12)).alias("month_no")
    ).agg(
        seasonal.alias("season"),
        lag_by_years(0, "volume").alias("actual"),
        lag_by_years(1, "volume").alias("baseline"),
        *[lag_by_years(years, "y").alias(f"y{years}") for years in (1, 2, 3)],
    )
    y1, y2, y3 = F.col("y1"), F.col("y2"), F.col("y3")
    fits = months.groupBy(*series_keys).agg(
        F.count(y1).alias("n_recent"),
        _median(y1 - F.col("season")).alias("level"),
        F.coalesce(_median(y1 - y2), 12 * F.regr_slope(y1, "month_no")).alias("growth"),
        _median(y2 - y3).alias("earlier_growth"),
        F.collect_list(F.struct("month_no", "season", "actual", "baseline")).alias(
            "months"
        ),
    )
    return fits.filter(F.col("n_recent") == 12)
