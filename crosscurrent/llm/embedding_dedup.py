"""Find near-duplicate embeddings exactly, using tiled int8 matrix products with rigorous error bounds.

Vectors are hash-partitioned into blocks, and each pair of blocks forms a tile. Each tile computes dot
products of int8 codes. Per-vector quantisation errors bound the deviation from the true cosine similarity,
so only pairs whose error interval contains the threshold are recomputed in double precision.

A tile emits one link count and one spanning-forest edge per vector instead of every matching pair, so
large duplicate clusters don't inflate the row count. The number of dot products is quadratic in the
number of vectors, which is the trade-off for full recall.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.llm.components import connected_components, union_sets
from crosscurrent.llm.vectors import as_matrix, filter_valid_vectors, prepare_vectors
from crosscurrent.sources.scratch import stage, workspace

# Chunk size for both the dot products held in memory and the vector elements gathered for recomputation.
_STRIP_CELLS = 1 << 20

# Well above the float32 rounding error from scaling a dot product and summing its error bound.
_ROUNDING_TOLERANCE = 1e-5


class QuantisedVectors(NamedTuple):
    """Vectors with int8 codes, where ``scales * codes`` approximates each unit vector to within ``errors``."""

    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(
        unit_vectors - codes * scales[:, None].astype(np.float64), axis=1
    )
    return QuantisedVectors(vectors, norms, codes, scales, errors.astype(np.float32))


def error_bound(left_error: np.ndarray, right_error: np.ndarray) -> np.ndarray:
    """Return the Cauchy-Schwarz bound on the dot product error of two unit vectors with the given errors."""
    return left_error + right_error + left_error * right_error + _ROUNDING_TOLERANCE


def _find_similar_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs that meet ``threshold``, in row chunks. Within a single block, each pair appears once."""
    dimension = left.codes.shape[1]
    # NumPy has no fast int8 matmul, but float32 represents the dot products exactly while they stay below 2**24.
    exact_dtype = np.float32 if dimension * 127**2 < 1 << 24 else np.float64
    right_codes = right.codes.astype(exact_dtype)
    chunk_rows = max(_STRIP_CELLS // len(right.codes), 1)
    cutoffs = (threshold - error_bound(left.errors, right.errors.max())) / left.scales
    for row_start in range(0, len(left.codes), chunk_rows):
        col_start = row_start if left is right else 0
        products = (
            left.codes[row_start : row_start + chunk_rows].astype(exact_dtype)
            @ right_codes[col_start:].T
        )
        products *= right.scales[col_start:]
        candidates = np.flatnonzero(
            products >= cutoffs[row_start : row_start + chunk_rows, None]
        )
        i = candidates // products.shape[1] + row_start
        j = candidates % products.shape[1] + col_start
        margin = products.ravel()[candidates] * left.scales[i] - threshold
        if left is right:
            margin[i >= j] = -np.inf
        bound = error_bound(left.errors[i], right.errors[j])
        is_match = margin > bound
        borderline = np.flatnonzero(np.abs(margin) <= bound)
        for batch in np.array_split(
            borderline, len(borderline) * dimension // _STRIP_CELLS + 1
        ):
            a, b = i[batch], j[batch]
            is_match[batch] = (
                np.vecdot(left.vectors[a], right.vectors[b])
                / (left.norms[a] * right.norms[b])
                >= threshold
            )
        yield i[is_match], j[is_match]


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched vector's link count and the smallest id in its component within the tile."""
    block_ids = {tile["low"][0].as_py(), tile["high"][0].as_py()}
    blocks = [
        as_matrix(rows)
        for block_id in sorted(block_ids)
        if len(rows := tile.filter(pc.equal(tile["block"], block_id)))
    ]
    ids = np.sort(tile["vec_id"].to_numpy())
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    if len(blocks) == len(block_ids):
        tile_indices = [np.searchsorted(ids, vec_ids) for vec_ids, _ in blocks]
        quantised = [quantise(vectors) for _, vectors in blocks]
        for i, j in _find_similar_pairs(quantised[0], quantised[-1], threshold):
            i, j = tile_indices[0][i], tile_indices[-1][j]
            n_links += np.bincount(i, minlength=len(ids)) + np.bincount(
                j, minlength=len(ids)
            )
            union_sets(roots, i, j)
    return pa.table({"vec_id": ids, "n_links": n_links, "root": ids[roots]}).filter(
        n_links > 0
    )


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, block_rows: int = 16_384
) -> DataFrame:
    """Cluster near-duplicates by linking vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (its number of matches), ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether that id is its own). Vectors that are null, zero or contain a
    null or non-finite element never match, nor do vectors of different dimensions. A task holds two blocks of
    about ``block_rows`` vectors, and every vector is replicated to one tile per block.
    """
    vectors_df = prepare_vectors(embeddings)
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(vectors_df.count() / block_rows), math.isqrt(2 * parallelism) + 1
    )
    tiles = (
        filter_valid_vectors(vectors_df)
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("other")
        # Tiles are compute-heavy for their size, so set the partition count to stop AQE from coalescing them.
        .repartition(min(2 * n_blocks**2, 16 * parallelism), "dimension", "low", "high")
        .groupBy("dimension", "low", "high")
    )
    with workspace(embeddings.sparkSession) as materialize:
        match_schema = "vec_id long, n_links long, root long"
        matches = materialize(
            tiles.applyInArrow(
                lambda tile: _compare_tile(tile, threshold), match_schema
            )
        )
        components = connected_components(
            matches.select("vec_id", "root"), materialize
        ).toDF("vec_id", "component")
        link_counts = matches.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        joined = vectors_df.select("vec_id").join(link_counts, "vec_id", "left")
        result = joined.join(components, "vec_id", "left").select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            F.isnull("component").alias("kept"),
        )
        return stage(result)
