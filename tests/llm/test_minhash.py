import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crosscurrent.llm import minhash, queries
from crosscurrent.llm.shingles import Banding, Sketch, parity_sketch, shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, components, make_documents, prose, words
from tests.support import rows


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def brute_force_dedupe(texts: list, width: int) -> list[tuple]:
    sets = [shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(sets), 2)
        if 0 < 4 * max(len(left), len(right)) <= 5 * min(len(left), len(right))
        and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    return [
        (i, len(sets[i]), min_id, i == min_id)
        for i, min_id in components(range(len(sets)), edges).items()
    ]


@settings(deadline=None)
@given(st.lists(st.text("aAb \n"), min_size=2, max_size=4), st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts), width)]
    for (left, left_text), (right, right_text) in itertools.product(
        zip(hashed, texts), repeat=2
    ):
        assert len(left & right) == len(
            shingles(left_text, width) & shingles(right_text, width)
        )


@settings(deadline=None)
@given(st.integers(1, 600), st.integers(0, 300), st.integers(0, 300))
def test_sketches_never_overestimate_symmetric_difference(
    n_shared, n_left_only, n_right_only
):
    hashes = np.random.default_rng(n_shared).integers(
        1 << 63, size=n_left_only + n_shared + n_right_only, dtype=np.uint64
    )
    sets = hashes[: n_left_only + n_shared], hashes[n_left_only:]
    left, right = (
        Sketch.read(len(hash_set), parity_sketch(hash_set)) for hash_set in sets
    )
    assert (
        left.least_difference(right)
        == right.least_difference(left)
        <= n_left_only + n_right_only
    )


def test_lsh_miss_rate_matches_banding_prediction():
    assert Banding.tuned(0.8, 2e-5) == (20, 3)
    banding = Banding(6, 3)
    hashes = np.random.default_rng(1).integers(
        1 << 64, size=(4000, 100), dtype=np.uint64
    )
    left, right = (
        banding.half_keys(list(part), 0).values.reshape(-1, 6)
        for part in (hashes[:, :90], hashes[:, 10:])
    )
    assert ((left == right).sum(axis=1) < 2).mean() == pytest.approx(
        banding.miss_rate(0.8), abs=0.015
    )


def test_duplicate_documents_matches_brute_force(spark, sample_folder):
    texts = [
        text
        for _, text in rows(
            queries.read(spark, sample_folder, "documents"), "doc_id", "text"
        )
    ]
    assert rows(
        queries.duplicate_documents(spark, sample_folder)
    ) == brute_force_dedupe(texts, 4)


def test_finds_all_duplicates_when_skewed_buckets_are_tiled(spark, monkeypatch):
    rng = random.Random(2)
    base, long_doc, shared_prefix = (
        words(prose(rng, n_words)) for n_words in (120, 900, 60)
    )

    def make_variant(n_edits: int) -> str:
        edit_indices = rng.sample(range(len(base)), n_edits)
        return " ".join(
            str(rng.random()) if index in edit_indices else word
            for index, word in enumerate(base)
        )

    texts = [
        *[make_variant(rng.choice([2, 2, 3])) for _ in range(150)],
        *[" ".join(long_doc[start : start + 100]) for start in range(0, 800, 9)],
        *[" ".join(shared_prefix) + " " + prose(rng, 12) for _ in range(60)],
        *[prose(rng, 50)] * 150,
    ]
    rng.shuffle(texts)
    monkeypatch.setattr(minhash, "_TILE_ROWS", 25)
    monkeypatch.setattr("crosscurrent.operators.hot_keys._HOT_ROWS", 20)
    expected = brute_force_dedupe(texts, 5)
    assert 60 < sum(is_canonical for *_, is_canonical in expected) < 200
    assert rows(minhash.near_duplicates(make_documents(spark, texts))) == expected


def test_deduplicates_edge_cases_and_pairs_at_threshold(spark):
    at_threshold = ["a b c d e f g h", "A  b c d e f g h\ni"]
    below_threshold = ["k l m n o p q", "k l m n o p q r"]
    docs = make_documents(
        spark,
        [*at_threshold, *below_threshold, "É", "é", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
    ).withColumn("kept", F.lit("clash"))
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    deduplicated = minhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [doc_id for (doc_id,) in rows(deduplicated, "doc_id")] == [
        0,
        *range(2, 6 + len(EDGE_CASE_TEXTS) + 3),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_empty_input_has_no_duplicates(spark, texts):
    assert rows(
        minhash.near_duplicates(make_documents(spark, texts))
    ) == brute_force_dedupe(texts, 5)
