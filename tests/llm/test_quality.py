import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosscurrent.llm import crf, quality, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, junk, prose
from tests.support import get_executed_plan, rows

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    labels = [int(doc_id % 4 > 0) for doc_id in range(300)]
    texts = [(prose if label else junk)(rng, rng.randint(20, 200)) for label in labels]
    return make_documents(spark, texts), spark.createDataFrame(
        list(enumerate(labels)), LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    docs, labels = labelled
    return quality.train(docs, labels.filter("doc_id < 200"))


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 6, 2])
    model = crf.LinearChainCRF(rng.normal(size=2), rng.normal(size=(2, 2)))
    features = rng.normal(size=(lengths.sum(), 2))
    expected = []
    for scores in filter(
        len, np.split(features @ model.weights, lengths.cumsum()[:-1])
    ):
        labellings = np.array(list(itertools.product((0, 1), repeat=len(scores))))
        weights = np.exp(
            labellings @ scores
            + model.transitions[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
        )
        expected += list(weights @ labellings / weights.sum())
    assert model.marginals(features, lengths) == pytest.approx(expected)


def test_crf_fit_matches_feature_expectations_and_favours_self_transitions():
    rng = np.random.default_rng(2)
    lengths = np.full(100, 8)
    labels = np.repeat(rng.integers(2, size=200), 4)
    features = np.stack([labels + rng.normal(size=800), np.ones(800)], axis=1)
    model = crf.fit(features, labels, lengths, penalty=0.1)
    assert (labels - model.marginals(features, lengths)) @ features == pytest.approx(
        0.1 * model.weights, abs=0.1
    )
    assert np.trace(model.transitions) > model.transitions.sum() / 2 + 1


def test_held_out_documents_are_classified_correctly(labelled, model):
    docs, labels = labelled
    filtered = quality.filter_by_quality(docs.filter("doc_id >= 200"), model)
    assert filtered.columns == docs.columns
    assert rows(filtered, "doc_id") == rows(
        labels.filter("doc_id >= 200 AND quality = 1"), "doc_id"
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(3)
    clean_lines = [prose(rng, 40).replace("\n", " ") for _ in range(5)]
    lines = [
        *clean_lines[:3],
        "",
        clean_lines[3].replace(" ", "### "),
        clean_lines[4].replace(" ", "### "),
    ]
    (result,) = quality.score(
        make_documents(spark, ["\n".join(lines)]), model
    ).collect()
    assert [score and score > 0.5 for score in result.line_scores] == [
        True,
        True,
        True,
        None,
        False,
        False,
    ]
    weighted = [
        (line_score, len(line) + 1)
        for line_score, line in zip(result.line_scores, lines)
        if line
    ]
    assert result.score == pytest.approx(
        np.average([p for p, _ in weighted], weights=[n for _, n in weighted])
    )


def test_scores_edge_cases_in_single_pass_without_shuffle(spark, model):
    long_text = prose(random.Random(4), 60_000)
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, long_text, long_text]).withColumn(
        "score", F.lit("clash")
    )
    scored = quality.score(docs.withColumn("doc_id", F.lit(None).cast("long")), model)
    scores = [row.score for row in scored.collect()]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[-1] == pytest.approx(scores[-2]) and scores[-1] > 0.9
    assert get_executed_plan(scored).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(scored)
    assert quality.score(docs.limit(0), model).count() == 0


def test_training_ignores_invalid_labels_and_duplicate_rows(spark, labelled, model):
    docs, labels = labelled
    invalid = spark.createDataFrame(
        [(250, 0), (250, 1), (251, None), (252, 7), (None, 1), (9999, 0)], LABEL_SCHEMA
    )
    labels = labels.filter("doc_id < 200")
    retrained_model = quality.train(
        docs.union(docs).repartition(5), labels.union(labels).union(invalid)
    )
    assert retrained_model.weights == pytest.approx(model.weights)


def test_non_empty_text_scores_one_half_without_training_labels(spark):
    docs = make_documents(spark, ["Some words.\nMore.", ""])
    model = quality.train(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert [row.score for row in quality.score(docs, model).collect()] == pytest.approx(
        [0.5, 0]
    )


def test_document_quality_has_high_per_class_recall_on_held_out_sample(
    spark, sample_folder
):
    scored = queries.document_quality(spark, sample_folder).join(
        queries.read(spark, sample_folder, "labels"), "doc_id"
    )
    recalls = (
        scored.filter("held_out")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) > 0.85
