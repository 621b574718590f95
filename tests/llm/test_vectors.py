import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosscurrent.llm import queries
from crosscurrent.llm.embedding_dedup import (
    error_bound,
    near_duplicate_vectors,
    quantise,
)
from crosscurrent.llm.neighbours import RandomProjectionForest, nearest_neighbours
from tests.llm.corpus import components
from tests.support import rows

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]


def make_embeddings(spark, vectors):
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    return df.withColumns(
        {name: F.lit("clash") for name in ("block", "dimension", "score", "n_links")}
    )


def recall(result, vectors: np.ndarray) -> float:
    """Return recall@10 against exact search, after checking each query's ranks and scores."""
    neighbours_by_query, hits = defaultdict(list), []
    for query_id, *neighbour in rows(result):
        neighbours_by_query[query_id].append(neighbour)
    for query_id, neighbours in neighbours_by_query.items():
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        ranks, ids, scores = map(list, zip(*neighbours))
        assert ranks == list(range(1, 11)) and scores == sorted(
            scores
        ) == pytest.approx(distances[ids], rel=1e-12)
        hits += [
            true_id in ids for true_id in np.argsort(distances, kind="stable")[:10]
        ]
    return np.mean(hits)


def test_recall_on_gaussian_vectors_across_shards_and_query_blocks(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 32))
    df = make_embeddings(spark, vectors.tolist())
    result = nearest_neighbours(df, df.filter("vec_id % 3 = 0"), shard_rows=800)
    assert result.count() == 10_000 and recall(result, vectors) > 0.95


def test_nearest_vectors_query_recall(spark, sample_folder):
    vectors = np.array(
        [row[1] for row in rows(queries.read(spark, sample_folder, "embeddings"))]
    )
    result = queries.nearest_vectors(spark, sample_folder)
    assert {query_id for (query_id,) in rows(result, "query_id")} == set(
        range(0, len(vectors), 100)
    )
    assert recall(result, vectors) >= 0.9


def test_clustered_vectors_yield_small_candidate_set():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 32)), 50, axis=0) + 0.1 * rng.normal(
        size=(5000, 32)
    )
    forest = RandomProjectionForest(vectors, n_trees=8, leaf_rows=32, seed=0)
    assert len(forest.candidates(vectors[0], forest.leaves_needed(10, 0.98), 11)) < 500
    assert sorted(
        np.concatenate([leaf for _, leaf in forest.leaves(vectors[0])])
    ) == sorted([*range(5000)] * 8)


def test_ties_between_duplicates_are_broken_by_smallest_id(spark):
    df = make_embeddings(
        spark,
        [[0.1, 0.7]] * 900 + np.random.default_rng(3).normal(size=(600, 2)).tolist(),
    )
    result = nearest_neighbours(
        df, df.filter("vec_id IN (1, 899)"), k=3, shard_rows=1000
    )
    assert rows(result, "query_id", "vec_id") == [
        (1, 0),
        (1, 2),
        (1, 3),
        (899, 0),
        (899, 1),
        (899, 2),
    ]


def test_search_handles_invalid_duplicate_and_empty_input(spark):
    df = make_embeddings(
        spark, [[3.0, 0.0], [0.0, 4.0], [1.0, 1.0, 1.0], *INVALID_VECTORS]
    )
    df = df.union(df).union(df.withColumn("vec_id", F.lit(None)))
    assert rows(nearest_neighbours(df, df)) == [(0, 1, 1, 5.0), (1, 1, 0, 5.0)]
    assert (
        nearest_neighbours(df.limit(0), df).count()
        == nearest_neighbours(df, df.limit(0)).count()
        == 0
    )


@pytest.mark.parametrize("dimension", [1, 3, 64, 1500])
def test_quantised_dot_products_stay_within_error_bounds(dimension):
    vectors, norms, codes, scales, errors = quantise(
        np.random.default_rng(4).standard_cauchy((200, dimension))
    )
    estimates = codes.astype(np.int64) @ codes.T * np.outer(scales, scales)
    assert codes.dtype == np.int8
    assert (
        abs(estimates - vectors @ vectors.T / np.outer(norms, norms))
        <= error_bound(errors[:, None], errors)
    ).all()


@pytest.mark.parametrize("dimension", [16, 1100])
def test_dedup_matches_brute_force_near_cosine_threshold(spark, monkeypatch, dimension):
    monkeypatch.setattr("crosscurrent.llm.embedding_dedup._STRIP_CELLS", 2000)
    rng = np.random.default_rng(5)
    vectors = (
        np.repeat(rng.normal(size=(40, dimension)), 10, axis=0)
        + rng.normal(size=(400, dimension)) / 2.9
    )
    vectors = np.vstack(
        [vectors * rng.lognormal(size=(400, 1)), np.repeat(vectors[:1], 200, axis=0)]
    )
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors.T / np.outer(norms, norms) - 2 * np.eye(600)
    assert (abs(cosines - 0.9) < 0.001).sum() > 20
    component_ids = components(range(600), np.argwhere(cosines >= 0.9).tolist())
    expected = [
        (i, (cosines[i] >= 0.9).sum(), component_ids[i], component_ids[i] == i)
        for i in range(600)
    ]
    assert (
        rows(
            near_duplicate_vectors(
                make_embeddings(spark, vectors.tolist()), block_rows=100
            )
        )
        == expected
    )


def test_dedup_handles_invalid_duplicate_and_empty_input(spark):
    df = make_embeddings(
        spark,
        [
            [1e-200, 0.0],
            [1e200, 1.0],
            [1.0, 0.0, 0.0],
            *INVALID_VECTORS,
            *INVALID_VECTORS,
        ],
    )
    df = df.union(df).union(df.withColumn("vec_id", F.lit(None)))
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(2, 15)]
    assert rows(near_duplicate_vectors(df)) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        *singletons,
    ]
    assert near_duplicate_vectors(df.limit(0)).count() == 0
