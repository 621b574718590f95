"""Fit a logistic curve to the challenger channel's share of value for each entity.

The curve is ``max_share / (1 + exp(-rate * (month - midpoint)))``. Spark aggregates each entity's points
into an array bounded by the date range, and each task fits hundreds of entities at once with matrix operations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.functions.arithmetic import quotient
from crosscurrent.functions.months import month_number
from crosscurrent.operators.reshape import repartition_by_series
from crosscurrent.schema import ENTITY_KEYS, DEFAULT_CHANNEL_PAIR, Keys, ChannelPair

# Bounds of max_share, rate and midpoint.
LOWER_BOUNDS = np.array([0.01, 0.001, -120.0])
UPPER_BOUNDS = np.array([1.0, 1.0, 360.0])

_FIT_COLUMNS = ["max_share", "rate", "midpoint", "rmse"]
_MAX_STEPS = 200
_MAX_CELLS = 1 << 15


def adoption_curves(
    wide: DataFrame,
    rivals: ChannelPair = DEFAULT_CHANNEL_PAIR,
    min_months: int = 24,
    by: Keys = ENTITY_KEYS,
) -> DataFrame:
    """Fit a bounded least-squares curve for each entity with both values positive in at least ``min_months`` months.

    ``converged`` is false if the fit reached the iteration limit before meeting the tolerance.
    """
    incumbent, challenger = (F.col(name) for name in rivals.values)
    points = wide.filter((incumbent > 0) & (challenger > 0)).select(
        *by,
        month_number().alias("month"),
        quotient(challenger, challenger + incumbent).alias("share"),
    )
    entities = (
        repartition_by_series(points, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_points"),
            F.sort_array(F.collect_list(F.struct("month", "share"))).alias("points"),
        )
        .filter(F.size(F.array_distinct("points.month")) >= min_months)
    )
    fit_udf = F.arrow_udf(
        _fit_batch,
        ", ".join(f"{name} double" for name in _FIT_COLUMNS) + ", converged boolean",
    )
    return entities.withColumn("fit", fit_udf("points")).select(
        *by, "n_points", "fit.*"
    )


def _fit_batch(entities: pa.Array) -> pa.Array:
    """Pivot the points into an entity-by-month matrix of bounded size and fit a curve to each row."""
    points = entities.flatten()
    months, col_index = np.unique(points.field("month").to_numpy(), return_inverse=True)
    if len(entities) > 1 and len(entities) * len(months) > _MAX_CELLS:
        half = len(entities) // 2
        return pa.concat_arrays(
            [_fit_batch(entities[:half]), _fit_batch(entities[half:])]
        )

    shares = points.field("share").to_numpy()
    n_points = entities.value_lengths().to_numpy()
    row_index = np.repeat(np.arange(len(entities)), n_points)
    weights, totals = np.zeros((2, len(entities), len(months)))
    np.add.at(weights, (row_index, col_index), 1)
    np.add.at(totals, (row_index, col_index), shares)
    params, converged = _refine_curves(
        _grid_search(months, weights, totals), months, weights, totals
    )
    residuals = (
        shares
        - (params[:, :1] * _evaluate_unit_curves(params, months))[row_index, col_index]
    )
    rmse = np.sqrt(np.bincount(row_index, residuals**2) / n_points)
    return pa.StructArray.from_arrays(
        [*params.T, rmse, converged], [*_FIT_COLUMNS, "converged"]
    )


def _evaluate_unit_curves(params: np.ndarray, months: np.ndarray) -> np.ndarray:
    """Evaluate each logistic curve at ``months`` on a 0 to 1 scale, ignoring ``max_share``."""
    return 1 / (1 + np.exp(np.minimum(params[:, 1:2] * (params[:, 2:3] - months), 50)))


def _grid_search(
    months: np.ndarray, weights: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Grid-search rate and midpoint for each row's initial parameters; the optimal ``max_share`` has a closed form."""
    best_params = np.zeros((len(weights), 3))
    best_loss = np.full(len(weights), np.inf)
    midpoints = np.linspace(LOWER_BOUNDS[2], UPPER_BOUNDS[2], 81)
    for rate in np.geomspace(LOWER_BOUNDS[1], UPPER_BOUNDS[1], 16):
        sigmoids = _evaluate_unit_curves(
            np.array([(1, rate, midpoint) for midpoint in midpoints]), months
        ).T
        sum_xy = totals @ sigmoids
        sum_xx = weights @ sigmoids**2
        max_shares = np.clip(sum_xy / sum_xx, LOWER_BOUNDS[0], UPPER_BOUNDS[0])
        losses = max_shares * (max_shares * sum_xx - 2 * sum_xy)
        (improved,) = np.nonzero(losses.min(axis=1) < best_loss)
        best_indices = losses[improved].argmin(axis=1)
        best_loss[improved] = losses[improved, best_indices]
        best_params[improved] = np.column_stack(
            [
                max_shares[improved, best_indices],
                np.full(len(improved), rate),
                midpoints[best_indices],
            ]
        )
    return best_params


def _refine_curves(
    params: np.ndarray, months: np.ndarray, weights: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Refine the curves with Levenberg-Marquardt, fixing any parameter whose bound constraint is active."""
    means = totals / np.maximum(weights, 1)
    damping = np.full(len(params), 1e-3)
    active = np.arange(len(params))
    for _ in range(_MAX_STEPS):
        current = params[active]
        weight = weights[active]
        mean = means[active]
        sigmoid = _evaluate_unit_curves(current, months)
        residual = mean - current[:, :1] * sigmoid
        slope = current[:, :1] * sigmoid * (1 - sigmoid)
        jacobian = np.stack(
            [sigmoid, slope * (months - current[:, 2:3]), -slope * current[:, 1:2]],
            axis=1,
        )
        neg_gradient = np.einsum("epm,em->ep", jacobian, weight * residual)
        is_free = np.where(
            neg_gradient < 0, current > LOWER_BOUNDS, current < UPPER_BOUNDS
        )
        normal_matrix = (
            (jacobian * weight[:, None])
            @ jacobian.transpose(0, 2, 1)
            * (is_free[:, :, None] & is_free[:, None])
        )
        normal_matrix += np.eye(3) * (
            damping[active, None, None] * normal_matrix + 1e-100
        )
        trial = np.clip(
            current
            + np.linalg.solve(normal_matrix, (neg_gradient * is_free)[..., None])[
                ..., 0
            ],
            LOWER_BOUNDS,
            UPPER_BOUNDS,
        )

        sigmoid = _evaluate_unit_curves(trial, months)
        trial[:, 0] = np.clip(
            (weight * mean * sigmoid).sum(1) / (weight * sigmoid**2).sum(1),
            LOWER_BOUNDS[0],
            UPPER_BOUNDS[0],
        )
        loss = (weight * residual**2).sum(1)
        improvement = loss - (weight * (mean - trial[:, :1] * sigmoid) ** 2).sum(1)
        params[active[improvement > 0]] = trial[improvement > 0]
        damping[active] = np.maximum(
            damping[active] * np.where(improvement > 0, 0.2, 5), 1e-9
        )
        active = active[np.abs(improvement) > 1e-7 * loss + 1e-16]
        if not len(active):
            break
    return params, ~np.isin(np.arange(len(params)), active)
