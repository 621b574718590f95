"""Seasonally adjust time series with evolving seasonality, outliers, level shifts and gaps.

Spark aggregates each series into an array of monthly totals, whose size is bounded by the date range.
Rolling medians and local linear fits are then vectorized over a batch of series, since Spark's sliding
window frames would recompute them for every row.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.functions.months import month_start
from crosscurrent.operators.reshape import monthly_totals
from crosscurrent.schema import ENTITY_KEYS, Keys

# A series is log-transformed if more than this fraction of its non-zero months is positive.
_MIN_POSITIVE_SHARE = 0.9
# Anomaly threshold, as a multiple of the median absolute drift-adjusted monthly change.
_THRESHOLD = 7
# Lower bound on a series' noise estimate, as a fraction of its level.
_NOISE_FLOOR = 0.002

# Window offsets, in months, for estimating the trend and the seasonal component.
_NEARBY_OFFSETS = np.arange(-6, 7)
_SAME_MONTH_OFFSETS = np.arange(-36, 37, 12)
_SERIES_GAP_MONTHS = 37
_MAX_MONTHS = 1 << 15


def seasonally_adjust(long: DataFrame, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Decompose each monthly series into ``trend`` and ``seasonal`` components and compute its ``adjusted`` values.

    The ``model`` is multiplicative for mostly positive series and additive otherwise. Seasonality is
    estimated from three years on each side, so it may drift. An unusually large change is a level
    shift if it persists and an outlier otherwise. The trend follows level shifts and ignores
    outliers; both remain in the adjusted value. Gaps are neither imputed nor collapsed.
    """
    series_keys = [*by, "metric"]
    series_window = Window.partitionBy(*series_keys)
    value = F.col("value").cast("double")
    use_log = F.col("in_logs")
    mostly_positive = F.count_if(value > 0).over(
        series_window
    ) > _MIN_POSITIVE_SHARE * F.count_if(value != 0).over(series_window)
    scale = F.col("size")
    y = F.when(use_log, F.log(value)).otherwise(
        F.zeroifnull(F.try_divide(value, scale))
    )
    series_arrays = (
        monthly_totals(long, ["value"], series_keys)
        .withColumns(
            {
                "in_logs": mostly_positive,
                "size": F.avg(F.abs(value)).over(series_window),
            }
        )
        .groupBy(*series_keys, use_log, scale)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("month", y.alias("y"), "value"))
            ).alias("months")
        )
    )
    decompose_udf = F.arrow_udf(
        _decompose_batch,
        "array<struct<trend:double,season:double,outlier:boolean,shift:boolean>>",
    )
    seasonal = F.col("parts.season")
    trend = F.col("parts.trend")
    return (
        series_arrays.withColumn("parts", decompose_udf("months.month", "months.y"))
        .select(*series_keys, use_log, scale, F.inline(F.arrays_zip("months", "parts")))
        .select(*series_keys, use_log, scale, "months.*", "parts")
        .select(
            *series_keys,
            month_start("month").alias("period"),
            "value",
            F.when(use_log, "multiplicative").otherwise("additive").alias("model"),
            F.when(use_log, F.exp(seasonal))
            .otherwise(scale * seasonal)
            .alias("seasonal"),
            F.when(use_log, value * F.exp(-seasonal))
            .otherwise(value - scale * seasonal)
            .alias("adjusted"),
            F.when(use_log, F.exp(trend)).otherwise(scale * trend).alias("trend"),
            F.col("parts.outlier").alias("is_outlier"),
            F.col("parts.shift").alias("is_level_shift"),
        )
    )


def _decompose_batch(months: pa.Array, values: pa.Array) -> pa.Array:
    """Decompose a batch of series as one flat array. Null values mark months whose logarithm is undefined."""
    lengths = months.value_lengths().to_numpy()
    if len(months) > 1 and lengths.sum() > _MAX_MONTHS:
        halves = slice(len(months) // 2), slice(len(months) // 2, None)
        return pa.concat_arrays(
            [_decompose_batch(months[half], values[half]) for half in halves]
        )

    month = months.flatten().to_numpy()
    y = values.flatten().to_numpy(zero_copy_only=False)
    series_ids = np.repeat(np.arange(len(lengths)), lengths)
    time_steps = np.where(
        np.diff(series_ids, prepend=-1), _SERIES_GAP_MONTHS, np.diff(month, prepend=0)
    )
    time_index = np.minimum(time_steps, _SERIES_GAP_MONTHS).cumsum()

    detrended = _build_window_frames(
        y - _frame_median(_build_window_frames(y, time_index, _NEARBY_OFFSETS)),
        time_index,
        _SAME_MONTH_OFFSETS,
    )
    level = y - np.where(_count_finite(detrended) >= 3, _frame_median(detrended), 0)
    is_shift, is_outlier, local_median = _detect_shifts_and_outliers(
        level, month, time_index, series_ids
    )
    trend = _fit_local_linear(
        _build_window_frames(
            np.where(is_outlier, np.nan, level),
            time_index + _SERIES_GAP_MONTHS * is_shift.cumsum(),
            _NEARBY_OFFSETS,
        )
    )
    trend = np.where(np.isnan(trend) | np.isnan(y), local_median, trend)

    detrended = _build_window_frames(
        np.where(is_outlier, np.nan, y - trend), time_index, _SAME_MONTH_OFFSETS
    )
    seasonal = np.nansum(detrended, axis=1) / np.where(
        _count_finite(detrended) >= 2, _count_finite(detrended), np.nan
    )
    seasonal = np.nan_to_num(
        seasonal - _transform_by_series(seasonal, series_ids, "mean")
    )
    components = {
        "trend": pa.array(trend, from_pandas=True),
        "season": seasonal,
        "outlier": is_outlier,
        "shift": is_shift,
    }
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()), pa.record_batch(components).to_struct_array()
    )


def _detect_shifts_and_outliers(
    level: np.ndarray, month: np.ndarray, time_index: np.ndarray, series_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the level shift mask, outlier mask and rolling median of a roughly deseasonalized level."""
    row_index = np.arange(len(level)) + _SERIES_GAP_MONTHS * series_ids
    elapsed = month - _build_window_frames(month, row_index, np.array([-1]))[:, 0]
    delta = level - _build_window_frames(level, row_index, np.array([-1]))[:, 0]
    drift = np.nan_to_num(
        _frame_median(
            _build_window_frames(delta / elapsed, time_index, _NEARBY_OFFSETS)
        )
    )
    residual = delta - drift * elapsed
    threshold = _THRESHOLD * np.fmax(
        _transform_by_series(np.abs(residual), series_ids, "median"), _NOISE_FLOOR
    )

    frames = _build_window_frames(level, row_index, np.arange(-3, 3))
    sustained_change = np.sign(residual) * (
        _frame_median(frames[:, 3:])
        - _frame_median(frames[:, :3])
        - drift * (elapsed + 2)
    )
    is_shift = (
        (np.abs(residual) > threshold)
        & (sustained_change > np.abs(residual) / 2)
        & (_count_finite(frames) == 6)
    )
    local_median = _frame_median(
        _build_window_frames(
            level, row_index + _SERIES_GAP_MONTHS * is_shift.cumsum(), np.arange(-2, 3)
        )
    )
    return (
        is_shift,
        np.isnan(level)
        | (np.abs(level - local_median) > threshold + 2 * np.abs(drift)),
        local_median,
    )


def _build_window_frames(
    values: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return one row per position with the values at the given offsets, or NaN where missing."""
    dense = np.full(positions[-1] + _SERIES_GAP_MONTHS, np.nan)
    dense[positions] = values
    return dense[positions[:, None] + offsets]


def _count_finite(frames: np.ndarray) -> np.ndarray:
    return np.isfinite(frames).sum(axis=1)


def _frame_median(frames: np.ndarray) -> np.ndarray:
    sorted_frames = np.sort(frames, axis=1)
    count = _count_finite(frames)
    rows = np.arange(len(frames))
    return (sorted_frames[rows, (count - 1) // 2] + sorted_frames[rows, count // 2]) / 2


def _fit_local_linear(frames: np.ndarray) -> np.ndarray:
    """Fit a least-squares line to each frame and return its value at the centre, or NaN with fewer than two points."""
    observed = np.isfinite(frames).astype(float)
    y = np.nan_to_num(frames)
    sum_t = observed @ _NEARBY_OFFSETS
    sum_tt = observed @ _NEARBY_OFFSETS**2
    determinant = observed.sum(axis=1) * sum_tt - sum_t**2
    return (y.sum(axis=1) * sum_tt - (y @ _NEARBY_OFFSETS) * sum_t) / np.where(
        determinant > 0, determinant, np.nan
    )


def _transform_by_series(
    values: np.ndarray, series_ids: np.ndarray, statistic: str
) -> np.ndarray:
    return pd.Series(values).groupby(series_ids).transform(statistic).to_numpy()
