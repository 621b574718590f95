import base64
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crosscurrent.llm import queries
from crosscurrent.sources.scratch import workspace
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, junk, prose, words
from tests.support import rows

CLEAN = set(range(100))
JUNK = set(range(100, 140))
COPIES = {140, 141}
LEAKS = {142, 143}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("corpus")
    texts = [prose(rng, 150) for _ in CLEAN] + [junk(rng, 150) for _ in JUNK]
    # Dummy credential, used only for testing.
    secrets = ["token=madeUp123", base64.b64encode(b"token=madeUp123").decode()]
    texts += [
        texts[0],
        texts[1] + " More.",
        *[f"{prose(rng, 99)} {secret} {prose(rng, 99)}" for secret in secrets],
    ]
    texts += EDGE_CASE_TEXTS
    docs = make_documents(
        spark, texts, rng.choices(["a", "b", "c", None], k=len(texts))
    )
    docs = docs.union(docs.filter("doc_id = 2")).union(
        docs.filter("doc_id = 3").withColumn("doc_id", F.lit(None))
    )
    conflicting_columns = {
        name: F.lit("clash")
        for name in ("score", "kept", "size", "copies", "ids", "count", "row")
    }
    docs.withColumns(conflicting_columns).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in CLEAN | JUNK]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_processes_full_output_of_previous_stage(spark, folder):
    tables = [queries.read(spark, folder, "documents")]
    with workspace(spark) as checkpoint:
        for _, stage in corpus_pipeline.STAGES:
            tables.append(checkpoint(stage(spark, tables[-1], folder)))
        assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
        filtered, deduplicated, redacted, mixed, pieces = (
            table.collect() for table in tables[1:]
        )
        assert rows(corpus_pipeline.run(spark, folder)) == rows(tables[-1])

    filtered_ids = {row.doc_id for row in filtered}
    assert (
        CLEAN | COPIES | LEAKS <= filtered_ids
        and not JUNK & filtered_ids
        and all(words(row.text) for row in filtered)
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        filtered_ids - COPIES - {None}
    )
    assert {row.doc_id for row in set(redacted) - set(deduplicated)} == LEAKS and len(
        redacted
    ) == len(deduplicated)
    assert all(
        row.n_chars == len(row.text)
        and ("[REDACTED]" in row.text) == (row.doc_id in LEAKS)
        for row in redacted
    )
    n_mixed, n_redacted = (
        sum(len(words(row.text)) for row in table) for table in (mixed, redacted)
    )
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    assert n_mixed == pytest.approx(1.5 * n_redacted, rel=0.02)
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize("name", ["secrets", "mixing", "packing"])
def test_downstream_stages_handle_unfiltered_edge_cases(spark, folder, name):
    docs = queries.read(spark, folder, "documents")
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, docs, folder).toArrow().num_rows
        >= docs.count()
    )


@pytest.mark.parametrize("query", [corpus_pipeline.run, queries.text_likelihood])
def test_empty_tables_return_empty_results(spark, folder, tmp_path, query):
    for name in ("documents", "labels"):
        queries.read(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert query(spark, str(tmp_path)).count() == 0
