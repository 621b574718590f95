"""Approximate nearest neighbour search with random projection forests.

Vectors are hash-partitioned into evenly sized shards, regardless of how they cluster, and a forest is built
for each shard. A query traverses all trees of a forest best-first through a shared priority queue, and the
rows in the visited leaves are reranked by exact distance. The top results of all shards are then merged.

The number of leaves a query must visit depends on the data: a few if vectors are clustered, most of them if
they are uniformly distributed. Each forest therefore calibrates that number on its own rows before searching.
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from crosscurrent.llm.vectors import as_matrix, filter_valid_vectors, prepare_vectors

# Rows sampled per shard to calibrate the number of leaves to visit against exact neighbours.
_PROBES = 64

# A query this close to a split, relative to its norm, searches both sides, as its duplicates may be on either.
_SPLIT_TOLERANCE = 1e-12


class RandomProjectionForest:
    """Trees that split their rows at the median of a random projection until each leaf has at most ``leaf_rows``.

    A node is either an array of row indices (a leaf) or (direction, threshold, left child, right child).
    """

    def __init__(self, vectors: np.ndarray, n_trees: int, leaf_rows: int, seed: int):
        self.vectors = vectors
        self._leaf_rows = leaf_rows
        self._random = np.random.default_rng(seed)
        self._nodes: list[np.ndarray | tuple] = []
        self._roots = [self._grow(np.arange(len(vectors))) for _ in range(n_trees)]

    def _grow(self, rows: np.ndarray) -> int:
        node = rows
        if len(rows) > self._leaf_rows:
            # The line through two random points tends to align with directions of high variance.
            a, b = self.vectors[self._random.choice(rows, 2, replace=False)]
            direction = (
                a - b if (a != b).any() else self._random.standard_normal(len(a))
            )
            direction /= np.abs(direction).max()
            direction /= np.linalg.norm(direction)
            projections = self.vectors[rows] @ direction
            order = np.argsort(projections, kind="stable")
            mid = len(rows) // 2
            threshold = float(projections[order[mid - 1 : mid + 1]].mean())
            node = (
                direction,
                threshold,
                self._grow(rows[order[:mid]]),
                self._grow(rows[order[mid:]]),
            )
        self._nodes.append(node)
        return len(self._nodes) - 1

    def leaves(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Yield (cost, rows) for the leaves of all trees, lowest cost first.

        A leaf's cost is the sum of squared distances from the query to the splits that separate the two.
        """
        queue = [(0.0, root) for root in self._roots]
        while queue:
            cost, node_id = heapq.heappop(queue)
            while isinstance(node := self._nodes[node_id], tuple):
                direction, threshold, left, right = node
                margin = float(direction.dot(query)) - threshold
                node_id, far_child = (right, left) if margin > 0 else (left, right)
                heapq.heappush(queue, (cost + margin * margin, far_child))
            yield cost, node

    def candidates(
        self, query: np.ndarray, n_leaves: int, min_candidates: int
    ) -> np.ndarray:
        """Return the row indices in the ``n_leaves`` lowest-cost leaves.

        More leaves are visited while they contain the query or fewer than ``min_candidates`` rows have been found.
        """
        is_candidate = np.zeros(len(self.vectors), bool)
        cost_tolerance = _SPLIT_TOLERANCE**2 * query.dot(query)
        for n_visited, (cost, rows) in enumerate(self.leaves(query)):
            if (
                n_visited >= n_leaves
                and cost > cost_tolerance
                and np.count_nonzero(is_candidate) >= min_candidates
            ):
                break
            is_candidate[rows] = True
        return np.flatnonzero(is_candidate)

    def rerank(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` nearest of ``rows`` and their exact distances. Ties preserve input order."""
        deltas = self.vectors[rows]
        deltas -= query
        distances = np.sqrt(np.square(deltas, out=deltas).sum(axis=1))
        nearest = np.argsort(distances, kind="stable")[:k]
        return rows[nearest], distances[nearest]

    def leaves_needed(self, k: int, recall: float) -> int:
        """Estimate from sampled rows how many leaves a search must visit to reach the target ``recall`` at ``k``."""
        all_rows = np.arange(len(self.vectors))
        hit_ranks = [len(self._roots)]
        for probe in self._random.permutation(all_rows)[:_PROBES]:
            missing = set(
                self.rerank(self.vectors[probe], np.delete(all_rows, probe), k)[
                    0
                ].tolist()
            )
            for n_visited, (_, rows) in enumerate(self.leaves(self.vectors[probe]), 1):
                hits = missing.intersection(rows.tolist())
                hit_ranks += [n_visited] * len(hits)
                if not (missing := missing - hits):
                    break
        return int(np.quantile(hit_ranks, recall, method="higher"))


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    n_trees: int = 16,
    leaf_rows: int = 32,
    shard_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row of ``queries``, which has the columns of ``embeddings``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the Euclidean distance in double
    precision. Ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all.
    Candidates have the same dimension as the query and a different id. Vectors that are null, zero or contain
    a null or non-finite component are excluded. Search depth is calibrated to the target ``recall``. Each task
    holds about ``shard_rows`` vectors and at most about as many queries.
    """
    index_df = prepare_vectors(embeddings)
    query_df = prepare_vectors(queries)
    n_shards, n_blocks = (
        max(math.ceil(df.count() / shard_rows), 1) for df in (index_df, query_df)
    )
    n_tasks = min(
        4 * n_shards * n_blocks,
        16 * embeddings.sparkSession.sparkContext.defaultParallelism,
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        """Hash each row into one bucket and replicate it to every bucket on the other side of the cogroup."""
        bucketed = filter_valid_vectors(df).withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated.repartition(n_tasks, "dimension", "shard", "block").groupBy(
            "dimension", "shard", "block"
        )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard) and len(query_block):
            ids, vectors = as_matrix(shard)
            forest = RandomProjectionForest(vectors, n_trees, leaf_rows, seed)
            n_leaves = forest.leaves_needed(k, recall)
            for query_id, query in zip(*as_matrix(query_block)):
                rows = forest.candidates(query, n_leaves, k + 1)
                nearest, distances = forest.rerank(
                    query, rows[ids[rows] != query_id], k
                )
                results.append(
                    (np.full(len(nearest), query_id), ids[nearest], distances)
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    shards = bucket_and_replicate(index_df, "shard", n_shards, "block", n_blocks)
    query_blocks = bucket_and_replicate(query_df, "block", n_blocks, "shard", n_shards)
    candidates = shards.cogroup(query_blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
