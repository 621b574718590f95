"""Exact k-nearest-neighbour search over entity profiles, without a cross join.

A k-d tree built from a sample partitions the profiles into cells of roughly equal row count. An entity's
neighbours in its own cell give an upper bound on the search radius, and only cells within it are searched.
The sample affects how the work is partitioned, never the resulting distances.
"""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.sources.scratch import checkpoint

# At most 2^16 cells, with 16 sampled profiles each, which bounds the sample and broadcast sizes.
_MAX_DEPTH = 16
_SAMPLE_PER_CELL = 16
_MAX_DISTANCES = 1 << 16


class _KDTree(NamedTuple):
    """A complete binary tree of splits in heap order. IDs break ties, so identical profiles spread across cells."""

    axes: np.ndarray
    levels: np.ndarray
    ids: np.ndarray

    def cells_within(
        self, ids: np.ndarray, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired row indices and cells: each point's own cell first, then others within its squared radius."""
        rows = np.arange(len(ids))
        nodes = np.zeros(len(ids), np.int64)
        sq_offsets = np.zeros(points.shape)
        for _ in range(len(self.axes).bit_length()):
            offsets = points[rows, self.axes[nodes]] - self.levels[nodes]
            is_right = np.where(offsets == 0, ids[rows] >= self.ids[nodes], offsets > 0)
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(rows)), self.axes[nodes]] = offsets**2
            crosses_split = far_sq_offsets.sum(axis=1) < sq_radii[rows]
            rows = np.concatenate([rows, rows[crosses_split]])
            sq_offsets = np.concatenate([sq_offsets, far_sq_offsets[crosses_split]])
            nodes = np.concatenate(
                [2 * nodes + 1 + is_right, (2 * nodes + 2 - is_right)[crosses_split]]
            )
        return rows, nodes


def nearest_peers(profiles: DataFrame, k: int = 5, cell_size: int = 512) -> DataFrame:
    """Return each entity's ``k`` nearest neighbours by Euclidean distance over all columns except ``entity_id``."""
    profiles = checkpoint(profiles)
    feature_cols = profiles.drop("entity_id").columns
    broadcast_tree = profiles.sparkSession.sparkContext.broadcast(
        tuple(_build_kd_tree(profiles, feature_cols, cell_size))
    )
    assigned_schema = profiles.withColumn("cell", F.lit(0).cast("long")).schema

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cells = _KDTree(*broadcast_tree.value).cells_within(
                *_to_ids_and_matrix(batch, feature_cols), np.zeros(len(batch))
            )
            yield batch.append_column("cell", pa.array(cells))

    def replicate_to_candidate_cells(members: pa.Table) -> pa.Table:
        ids, points = _to_ids_and_matrix(members, feature_cols)
        sq_radii = np.concatenate(
            [
                sq_distances.max(axis=1)
                for _, _, sq_distances in _find_k_nearest(ids, points, ids, points, k)
            ]
        )
        rows, cells = _KDTree(*broadcast_tree.value).cells_within(ids, points, sq_radii)
        queries = members.drop_columns("cell").take(rows).append_column("cell", [cells])
        return queries.append_column("at_home", [np.arange(len(rows)) < len(ids)])

    def search_cell(queries: pa.Table) -> pa.Table:
        members = queries.filter(queries["at_home"]).sort_by("entity_id")
        blocks = zip(
            *_find_k_nearest(
                *_to_ids_and_matrix(queries, feature_cols),
                *_to_ids_and_matrix(members, feature_cols),
                k,
            )
        )
        query_ids, peer_ids, sq_distances = (
            np.concatenate(parts).ravel() for parts in blocks
        )
        neighbours = pa.table(
            {
                "entity_id": query_ids,
                "peer_id": peer_ids,
                "distance": np.sqrt(sq_distances),
            }
        )
        return neighbours.filter(query_ids != peer_ids)

    candidates = (
        profiles.mapInArrow(assign_cells, assigned_schema)
        .groupBy("cell")
        .applyInArrow(
            replicate_to_candidate_cells, f"{assigned_schema.toDDL()}, at_home boolean"
        )
        .groupBy("cell")
        .applyInArrow(search_cell, "entity_id bigint, peer_id bigint, distance double")
    )
    rank = F.row_number().over(
        Window.partitionBy("entity_id").orderBy("distance", "peer_id")
    )
    return candidates.select(
        "entity_id", rank.alias("place"), "peer_id", "distance"
    ).filter(F.col("place") <= k)


def _to_ids_and_matrix(
    rows: pa.Table | pa.RecordBatch, feature_cols: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    return rows["entity_id"].to_numpy(), np.column_stack(
        [rows[name].to_numpy() for name in feature_cols]
    )


def _build_kd_tree(
    profiles: DataFrame, feature_cols: list[str], cell_size: int
) -> _KDTree:
    """Repeatedly split a sample at the median of its highest-variance axis, targeting at most ``cell_size`` rows per cell."""
    n_profiles = profiles.count()
    depth = min((n_profiles // cell_size).bit_length(), _MAX_DEPTH)
    if not depth:
        return _KDTree(*np.zeros((3, 0)))
    sample_size = max(_SAMPLE_PER_CELL << depth, 1000)
    sample = profiles.sample(min(1.0, sample_size / n_profiles), seed=0).toArrow()
    ids, points = _to_ids_and_matrix(sample.sort_by("entity_id"), feature_cols)
    splits, queue = [], deque([np.arange(len(ids))])
    for _ in range(2 ** min(depth, len(ids).bit_length() - 1) - 1):
        members = queue.popleft()
        axis = points[members].var(axis=0).argmax()
        left, right = np.array_split(
            members[np.lexsort((ids[members], points[members, axis]))], 2
        )
        splits.append((axis, points[right[0], axis], ids[right[0]]))
        queue += [left, right]
    return _KDTree(*map(np.array, zip(*splits)))


def _find_k_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of query IDs, their ``k`` nearest candidate IDs and squared distances (infinite for self-matches)."""
    k = min(k, len(candidate_ids))
    block_size = max(1, _MAX_DISTANCES // len(candidate_ids))
    for start in range(0, len(query_ids), block_size):
        ids, points = (
            query_ids[start : start + block_size, None],
            queries[start : start + block_size],
        )
        sq_distances = sum(
            (points[:, [axis]] - candidates[:, axis]) ** 2
            for axis in range(points.shape[1])
        )
        sq_distances[ids == candidate_ids] = np.inf
        nearest = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        yield np.broadcast_to(ids, nearest.shape), candidate_ids[
            nearest
        ], np.take_along_axis(sq_distances, nearest, axis=1)
