"""Least-squares trends per entity, expressed as Spark aggregates and windows."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.functions.arithmetic import correlation, quotient
from crosscurrent.functions.months import month_number, month_start
from crosscurrent.operators.reshape import repartition_by_series, monthly_totals
from crosscurrent.schema import ENTITY_KEYS, DEFAULT_CHANNEL_PAIR, Keys, ChannelPair

# Monthly slopes below this magnitude are too flat to extrapolate over any useful horizon.
_FLAT_SLOPE_THRESHOLD = 1e-6
# Relative tolerance for floating-point error when comparing sums of squares.
_NOISE_TOLERANCE = 1e-11


def decline(
    wide: DataFrame,
    column: str = "cheque_volume",
    min_months: int = 24,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Fit a log-linear trend to the positive values and return annual percent change, half-life and R-squared."""
    points = wide.filter(F.col(column) > 0).select(
        *by, month_number().alias("t"), F.log(column).alias("y")
    )
    fits = (
        repartition_by_series(points, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_points"),
            F.count_distinct("t").alias("n_months"),
            F.regr_slope("y", "t").alias("slope"),
            (correlation(F.col("t"), F.col("y")) ** 2).alias("r_squared"),
        )
    )
    slope = F.col("slope")
    return fits.filter(F.col("n_months") >= min_months).select(
        *by,
        "n_points",
        (100 * F.expm1(12 * slope)).alias("annual_pct"),
        F.when(slope < -_FLAT_SLOPE_THRESHOLD, math.log(0.5) / (12 * slope)).alias(
            "half_life_years"
        ),
        "r_squared",
    )


def crossover_projection(
    wide: DataFrame,
    channel_pair: ChannelPair = DEFAULT_CHANNEL_PAIR,
    lookback_months: int = 36,
    min_months: int = 12,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Estimate months to crossover for challengers not yet ahead by extrapolating the recent log value ratio to zero."""
    incumbent, challenger = (F.col(name) for name in channel_pair.values)
    points = wide.filter((incumbent > 0) & (challenger > 0)).select(
        *by,
        "period",
        F.log(quotient(challenger, incumbent)).alias("y"),
        (challenger > incumbent).alias("ahead"),
    )
    recent_points = (
        points.withColumn("last_period", F.max("period").over(Window.partitionBy(*by)))
        .withColumn("t", month_number() - month_number("last_period"))
        .filter(F.col("t") > -lookback_months)
    )
    fits = recent_points.groupBy(*by, "last_period").agg(
        F.count("*").alias("n_points"),
        F.count_distinct("t").alias("n_months"),
        F.max_by("ahead", "period").alias("ahead"),
        F.regr_slope("y", "t").alias("monthly_slope"),
        F.regr_intercept("y", "t").alias("level"),
    )
    slope = F.col("monthly_slope")
    months_to_crossover = F.when(
        slope > _FLAT_SLOPE_THRESHOLD, F.greatest(F.lit(0.0), -F.col("level") / slope)
    )
    return fits.filter(~F.col("ahead") & (F.col("n_months") >= min_months)).select(
        *by,
        "last_period",
        "n_points",
        slope,
        months_to_crossover.alias("months_to_crossover"),
    )


def sharpest_step(
    wide: DataFrame,
    column: str = "cheque_volume",
    min_points: int = 36,
    margin: int = 12,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Find the month where a level shift most improves a log-linear fit, with at least ``margin`` points on each side.

    Candidate breakpoints need no separate fits. By the Frisch-Waugh-Lovell theorem, the shift is the sum of the
    trend residuals from that month onward, divided by the sum of squares of the detrended step indicator.
    """
    descending_window = Window.partitionBy(*by).orderBy(F.desc("month"))
    suffix_window = descending_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    month, y, t, n, n_after = (
        F.col(name) for name in ("month", "y", "t", "n_points", "n_after")
    )

    points = (
        monthly_totals(wide, [column], by)
        .filter(F.col(column) > 0)
        .withColumn("y", F.log(column))
    )
    centred = points.select(
        *by,
        month,
        F.count("*").over(full_window).alias("n_points"),
        (month - F.avg(month).over(full_window)).alias("t"),
        (y - F.avg(y).over(full_window)).alias("y"),
        F.var_pop(month).over(full_window).alias("t_variance"),
        F.var_pop(y).over(full_window).alias("y_variance"),
        F.regr_slope(y, month).over(full_window).alias("slope"),
    )
    trend_residual = y - F.col("slope") * t
    suffix_sums = centred.filter(
        (n >= min_points) & (F.col("y_variance") > 0)
    ).withColumns(
        {
            "n_after": F.count("*").over(suffix_window),
            "t_after": F.sum(t).over(suffix_window),
            "residual_after": F.sum(trend_residual).over(suffix_window),
        }
    )
    # Coefficients from regressing a unit step at this month on centred time.
    step_intercept = n_after / n
    step_slope = F.col("t_after") / (n * F.col("t_variance"))
    step = F.col("residual_after") / (
        n_after * (1 - step_intercept) - step_slope * F.col("t_after")
    )
    sse_reduction = F.col("step") * F.col("residual_after")
    best = F.col("best")
    candidate = F.struct(
        month, "step", step_intercept.alias("height"), step_slope.alias("tilt")
    )
    fitted = (
        suffix_sums.withColumn(
            "step", F.when((n_after >= margin) & (n - n_after >= margin), step)
        )
        .withColumn(
            "is_best",
            sse_reduction
            >= F.max(sse_reduction).over(full_window) * (1 - _NOISE_TOLERANCE)
            - n * _NOISE_TOLERANCE**2,
        )
        .withColumn(
            "best", F.min(F.when(F.col("is_best"), candidate)).over(full_window)
        )
    )
    residual = trend_residual - best["step"] * (
        (month >= best["month"]).cast("int") - best["height"] - best["tilt"] * t
    )
    return fitted.groupBy(*by, n).agg(
        month_start(F.min(best["month"])).alias("break_month"),
        (100 * F.expm1(F.min(best["step"]))).alias("step_pct"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
    )
