"""Panel regression of log incumbent volume on log challenger volume, with two-way fixed effects.

Entity effects control for entity size and month effects for common shocks. Spark removes the entity
effects by demeaning within each entity. What remains is a linear system with one unknown per calendar
month, whose size doesn't depend on the number of entities.
"""

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.functions.months import month_number
from crosscurrent.operators.reshape import repartition_by_series
from crosscurrent.schema import ENTITY_KEYS, DEFAULT_CHANNEL_PAIR, Keys, ChannelPair
from crosscurrent.sources.scratch import checkpoint

_MAX_CELLS = 1 << 22
# Variation below this fraction of the total, or below its square per point, is treated as floating-point error.
_NOISE_TOLERANCE = 1e-11


def fit_substitution_model(
    wide: DataFrame,
    channel_pair: ChannelPair = DEFAULT_CHANNEL_PAIR,
    by: Keys = ENTITY_KEYS,
    max_direct_months: int = 600,
) -> DataFrame:
    """Return one row with the least-squares ``elasticity`` and ``rmse``. The fit shows association, not causation.

    Panels of up to ``max_direct_months`` months use a direct solver. Longer ones use the conjugate
    gradient method, which never materialises the month-by-month matrix.
    """
    incumbent, challenger = (F.col(name) for name in channel_pair.volumes)
    points = wide.filter((incumbent > 0) & (challenger > 0)).select(
        *by,
        month_number().alias("month"),
        F.log(challenger).alias("x"),
        F.log(incumbent).alias("y"),
    )
    entities = checkpoint(
        repartition_by_series(points, by)
        .groupBy(*by)
        .agg(
            F.collect_list(F.struct("month", "x", "y")).alias("points"),
            *[F.avg(v).alias(f"mean_{v}") for v in "xy"],
        )
    )
    moments = _month_moments(entities)
    elasticity, month_effects = (
        _solve(entities, moments, max_direct_months) if len(moments) else (None, [])
    )

    # Pass the month effects to Spark as a single literal, indexed by offset from the first month.
    first_month = int(min(moments.index, default=0))
    dense_effects = np.zeros(max(moments.index, default=0) - first_month + 1)
    dense_effects[moments.index - first_month] = month_effects
    effect_lookup = F.from_json(
        F.lit(json.dumps(dense_effects.tolist())), "array<double>"
    )
    partial_residuals = F.transform(
        "points",
        lambda p: p["y"]
        - (elasticity or 0) * p["x"]
        - effect_lookup[p["month"] - first_month],
    )
    entity_effect = F.aggregate("misses", F.lit(0.0), lambda acc, x: acc + x) / F.size(
        "misses"
    )
    residuals = entities.select(partial_residuals.alias("misses")).select(
        entity_effect.alias("level"), "misses"
    )
    return residuals.select("level", F.posexplode("misses").alias("index", "miss")).agg(
        F.count("*").alias("n_points"),
        F.count_if(F.col("index") == 0).alias("n_entities"),
        F.lit(len(moments)).cast("long").alias("n_months"),
        F.lit(elasticity).cast("double").alias("elasticity"),
        F.sqrt(F.avg((F.col("miss") - F.col("level")) ** 2)).alias("rmse"),
    )


def _month_moments(entities: DataFrame) -> pd.DataFrame:
    """Return the count, sums and sums of products of the entity-demeaned points for each calendar month."""
    x = F.col("x") - F.col("mean_x")
    y = F.col("y") - F.col("mean_y")
    terms = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    by_month = entities.select("mean_x", "mean_y", F.inline("points")).groupBy("month")
    moments = by_month.agg(*[F.sum(term).alias(name) for name, term in terms.items()])
    return moments.toArrow().to_pandas().set_index("month").sort_index()


def _solve(
    entities: DataFrame, moments: pd.DataFrame, max_direct_months: int
) -> tuple[float | None, np.ndarray]:
    """Return the elasticity (``None`` if the fixed effects fully explain x) and the month effects."""
    totals = moments[["x", "y"]].to_numpy()
    counts = moments[["n"]].to_numpy()

    def apply_normal_matrix(effects: np.ndarray) -> np.ndarray:
        return counts * effects - _sum_entity_means(
            entities, moments.index.to_numpy(), effects
        )

    if len(moments) <= max_direct_months:
        effects = _solve_directly(
            apply_normal_matrix(np.eye(len(moments))), totals, counts
        )
    else:
        tolerance = _NOISE_TOLERANCE**2 * (
            moments[["xx", "yy"]].sum().to_numpy() + counts.sum()
        )
        effects = _conjugate_gradient(apply_normal_matrix, totals, counts, tolerance)
    xx, xy = moments[["xx", "xy"]].sum().to_numpy() - totals[:, 0] @ effects
    elasticity = (
        float(xy / xx)
        if xx > _NOISE_TOLERANCE * (moments.xx.sum() + _NOISE_TOLERANCE * counts.sum())
        else None
    )
    return elasticity, effects @ [-(elasticity or 0), 1]


def _sum_entity_means(
    entities: DataFrame, months: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Average each column of month ``effects`` per entity, then sum those means over each month's points."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(effects.shape)
        chunk_size = max(1, _MAX_CELLS // len(months))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch["month"][start : start + chunk_size]
                sizes = chunk.value_lengths().to_numpy()
                rows = np.repeat(np.arange(len(chunk)), sizes)
                columns = np.searchsorted(months, chunk.flatten())
                incidence = np.zeros((len(chunk), len(months)))
                np.add.at(incidence, (rows, columns), 1)
                total += incidence.T @ (incidence @ effects / sizes[:, None])
        yield pa.record_batch({"cell": np.arange(total.size), "amount": total.ravel()})

    partial_sums = entities.select("points.month").mapInArrow(
        compute_partial_sums, "cell bigint, amount double"
    )
    cell_totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
        .sort_by("cell")
    )
    return cell_totals["amount"].to_numpy().reshape(effects.shape)


def _solve_directly(
    normal_matrix: np.ndarray, totals: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Solve by pseudoinverse. The system is singular: month effects are identified only relative to entity effects."""
    scale = np.sqrt(counts)
    eigenvalues, eigenvectors = np.linalg.eigh(normal_matrix / scale / scale.T)
    basis = eigenvectors[:, eigenvalues > _NOISE_TOLERANCE]
    return (
        (basis / eigenvalues[eigenvalues > _NOISE_TOLERANCE])
        @ basis.T
        @ (totals / scale)
        / scale
    )


def _conjugate_gradient(
    apply_matrix: Callable[[np.ndarray], np.ndarray],
    totals: np.ndarray,
    counts: np.ndarray,
    tolerance: np.ndarray,
) -> np.ndarray:
    """Solve ``apply_matrix(effects) = totals`` for each column, preconditioned by the monthly point counts."""
    effects = np.zeros(totals.shape)
    residual = totals.copy()
    direction = totals / counts
    sq_norm = (residual * direction).sum(axis=0)
    # In exact arithmetic, this would converge in at most one iteration per month.
    for _ in range(10 * len(totals)):
        if not (unconverged := sq_norm > tolerance).any():
            return effects
        matrix_product = apply_matrix(direction)
        step_size = np.divide(
            sq_norm,
            (direction * matrix_product).sum(axis=0),
            out=np.zeros(2),
            where=unconverged,
        )
        effects += step_size * direction
        residual -= step_size * matrix_product
        prev_sq_norm = sq_norm
        sq_norm = (residual**2 / counts).sum(axis=0)
        direction = (
            residual / counts
            + np.divide(sq_norm, prev_sq_norm, out=np.zeros(2), where=unconverged)
            * direction
        )
    raise ArithmeticError("the month constants did not converge")
