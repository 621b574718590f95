import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from crosscurrent.llm import mixing, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, words
from tests.support import get_executed_plan, rows


def water_fill(sizes: dict, weights: dict, budget: Fraction) -> dict:
    targets, remaining = {}, set(sizes)
    while remaining:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if weights[source] * level > 2 * sizes[source]
        }
        targets |= {
            source: min(2 * sizes[source], weights[source] * level)
            for source in capped or remaining
        }
        remaining -= set(targets)
    return targets


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *["w " * rng.randint(1, 60) for _ in range(1500)]]
    source_names = ["hot", None, "", "Z", "a", "é", "\uff5e", "😀"]
    sources = ["blank"] * 3 + rng.choices(
        source_names, [40, 12, 1, 6, 9, 3, 14, 20], k=len(texts) - 3
    )
    return make_documents(spark, texts, sources), texts, sources


@pytest.fixture(scope="module")
def mixture(corpus):
    return queries.standard_mixture(mixing.compute_document_sizes(corpus[0]))


def test_source_mix_matches_reference_targets(spark, corpus, mixture, tmp_path):
    docs, texts, sources = corpus
    docs.withColumn("size", F.lit(-1)).repartition(7).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.source_mix(spark, str(tmp_path))
    sizes = defaultdict(int)
    sampled_sizes = Counter()
    for text, source in zip(texts, sources):
        sizes[source] += len(words(text))
    weights = dict(zip([*sorted(set(sizes) - {None}), None], [3, 1, 2] * 3))
    targets = water_fill(sizes, weights, Fraction(3, 2) * sum(sizes.values()))
    assert (
        2 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )
    for row, text, source in zip(sorted(result.collect()), texts, sources, strict=True):
        assert (row.size, row.source_size) == (len(words(text)), sizes[source])
        assert row.target == pytest.approx(float(targets[source])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        assert abs(row.copies * row.source_size - row.target) <= row.source_size
        sampled_sizes[source] += row.taken
    assert all(abs(sampled_sizes[source] - targets[source]) <= 30 for source in sizes)
    assert rows(result, "doc_id", "copies") == rows(
        mixture.assign(docs), "doc_id", "copies"
    )


def test_sample_replicates_same_rows_with_and_without_broadcast(
    corpus, mixture, monkeypatch
):
    docs = corpus[0].withColumns(
        {name: F.lit("clash") for name in ("row", "draw", "copies", "target", "a.b")}
    )
    expected = Counter(
        {doc_id: n for doc_id, n in rows(mixture.assign(docs), "doc_id", "copies") if n}
    )
    for broadcast_threshold in (1 << 20, 0):
        monkeypatch.setattr(mixing, "_BROADCAST_BYTES", broadcast_threshold)
        sample = mixture.sample(docs)
        assert (
            sample.columns == docs.columns
            and Counter(row.doc_id for row in sample.collect()) == expected
        )
        assert "Python" not in get_executed_plan(sample)


def test_sample_varies_by_seed_and_excludes_sources_without_positive_weight(corpus):
    docs = corpus[0]
    weighting = mixing.named_weights({"hot": 1, "a": -1})
    sample_a, sample_b = (
        mixing.plan_mixture(
            mixing.compute_document_sizes(docs), weighting, 0.1, seed=seed
        ).sample(docs)
        for seed in (1, 2)
    )
    assert set(rows(sample_a, "source")) == {("hot",)} and rows(
        sample_a, "doc_id"
    ) != rows(sample_b, "doc_id")


def test_oversized_budget_repeats_every_row_max_epochs_times(spark):
    docs = spark.createDataFrame(
        [(1, "a b", "s")] * 2 + [(None, "c", None)],
        "doc_id long, text string, source string",
    )
    mixture = mixing.plan_mixture(
        mixing.compute_document_sizes(docs),
        mixing.named_weights({}, 1),
        budget_share=10,
        max_epochs=3,
    )
    assert rows(mixture.assign(docs), "doc_id", "target", "copies") == [
        (None, 3, 3),
        (1, 12, 3),
        (1, 12, 3),
    ]


def test_empty_corpus_returns_empty_sample(corpus):
    docs = corpus[0].limit(0)
    assert (
        queries.standard_mixture(mixing.compute_document_sizes(docs))
        .sample(docs)
        .count()
        == 0
    )
