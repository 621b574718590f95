"""Compute connected components from an edge list without collecting any component on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.operators.hot_keys import join_skewed
from crosscurrent.sources.scratch import Materializer

_EDGE_SCHEMA = "node long, component long"
_EDGES_AT_ONCE = 1_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. ``roots`` maps every index to the smallest index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Rewrite ``edges`` as star graphs, with each node pointing directly to the smallest id in its component."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    union_sets(roots, *endpoints.reshape(edges.shape))
    return np.stack([ids, ids[roots]])[:, ids != ids[roots]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs in chunks of bounded size."""
    buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for batch in batches:
        buffer.append(np.stack([batch["node"], batch["component"]]))
        n_buffered += len(batch)
        if n_buffered >= _EDGES_AT_ONCE:
            # In sorted input, the last node may have more edges in the next chunk, so carry its edge over.
            star_edges = _to_star_edges(np.hstack(buffer))
            buffer, n_buffered = [star_edges[:, -1:]], 0
            yield pa.record_batch(list(star_edges[:, :-1]), ["node", "component"])
    yield pa.record_batch(
        list(_to_star_edges(np.hstack(buffer))), ["node", "component"]
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one parent and that parent is a root."""
    endpoints = edges.select(
        F.posexplode(F.array("component", "node")).alias("points", "id")
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum("points") + F.max(1 - F.col("points"))).alias("n_roles")
    )
    return not role_counts.filter(F.col("n_roles") > 1).count()


def connected_components(links: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each ``node`` with the smallest id in its ``component``, given a materialized edge list of two long columns.

    Root nodes are omitted from the result. Tasks first contract edges without a shuffle, a million at a time,
    which is enough for a small graph. Each further iteration applies one pointer-jumping step and merges each
    node's parents within its task, so even long chains converge in logarithmically many iterations. Edges are
    partitioned by their larger endpoint, which spreads a large component across partitions.
    """
    edges = links.select(
        F.greatest(*links.columns).alias("node"),
        F.least(*links.columns).alias("component"),
    )
    edges = materialize(
        edges.coalesce(links.count() // _EDGES_AT_ONCE + 1).mapInArrow(
            _contract_edges, _EDGE_SCHEMA
        )
    )
    while not _has_converged(edges):
        parents = (
            edges.groupBy("node").agg(F.min("component")).toDF("component", "further")
        )
        shortcuts = join_skewed(edges, parents, ["component"], "left")
        shortcuts = shortcuts.select(
            "node", F.coalesce("further", "component").alias("component")
        )
        edges = materialize(
            shortcuts.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, _EDGE_SCHEMA)
        )
    return edges
