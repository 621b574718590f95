"""Score document quality with a conditional random field (CRF) over lines.

The CRF labels each line good or bad based on its own features, the features of neighbouring lines and the
adjacent labels. A document's score is the length-weighted mean of its lines' marginal probabilities.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosscurrent.llm import crf
from crosscurrent.llm.line_features import (
    N_FEATURES,
    extract_line_features,
    add_neighbour_features,
)
from crosscurrent.llm.rows import sanitise_text
from crosscurrent.llm.words import (
    Ragged,
    lengths_to_offsets,
    chunk_slices,
    chunk_batches,
    run_indices,
    concat_ranges,
)

THRESHOLD = 0.7

# Labels are per document, so the label never changes within a text. Chaining two texts introduces label
# changes, which keeps the transition weights finite and makes the CRF weight a line above its neighbours.
_TEXTS_PER_CHAIN = 2


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 8000,
    sample_lines: int = 12,
    penalty: float = 0.03,
    seed: int = 0,
) -> crf.LinearChainCRF:
    """Fit the CRF to ``labels`` (``doc_id``, ``quality`` 0 or 1). Each line inherits its document's label.

    Training uses a seeded sample of at most ``sample_docs`` labelled documents and a seeded excerpt of at most
    ``sample_lines`` consecutive lines from each, with features computed on the full text. Labels other than
    0 and 1, conflicting labels and labels with no matching document are ignored. With no training data, the
    model predicts a probability of 0.5 for every line.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sample = (
        doc_labels.filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("lot", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("lot")
        .limit(sample_docs)
    )

    def sample_line_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text"):
            lines = extract_line_features(batch["text"])
            n_sampled = np.minimum(lines.chain_lengths, sample_lines)
            n_skipped = batch["lot"].to_numpy() % (lines.chain_lengths - n_sampled + 1)
            features = lines.features[
                concat_ranges(
                    lengths_to_offsets(lines.chain_lengths)[:-1] + n_skipped, n_sampled
                )
            ]
            packed = Ragged(
                features.astype("<f4").ravel(),
                lengths_to_offsets(n_sampled) * N_FEATURES,
            ).to_binary()
            yield batch.drop_columns("text").append_column("features", packed)

    examples = (
        docs.select("doc_id", sanitise_text().alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .select("lot", F.col("label").cast("long"), "text")
        .mapInArrow(sample_line_features, "lot long, label long, features binary")
        .groupBy("lot", "label")
        .agg(F.max("features").alias("features"))
        .filter(F.length("features") > 0)
        .toArrow()
        .sort_by("lot")
    )
    packed = Ragged.from_binary(examples["features"].combine_chunks(), "<f4")
    n_lines = packed.lengths // N_FEATURES
    chain_lengths = np.add.reduceat(
        n_lines, np.arange(0, len(n_lines), _TEXTS_PER_CHAIN)
    )
    features = add_neighbour_features(
        packed.values.reshape(-1, N_FEATURES), chain_lengths
    )
    return crf.fit(
        features,
        np.repeat(examples["label"].to_numpy(), n_lines),
        chain_lengths,
        penalty,
    )


def _score_texts(texts: pa.StringArray, model: crf.LinearChainCRF) -> pa.StructArray:
    lines = extract_line_features(texts)
    p_good = model.marginals(
        add_neighbour_features(lines.features, lines.chain_lengths), lines.chain_lengths
    )
    text_ids = run_indices(lines.chain_lengths)
    weighted_sums = np.bincount(text_ids, p_good * lines.sizes, len(texts))
    sizes = np.bincount(text_ids, lines.sizes, len(texts))
    flat_scores = np.zeros(len(lines.filled))
    flat_scores[lines.filled] = p_good
    line_scores = pa.ListArray.from_arrays(
        lines.bounds, pa.array(flat_scores, mask=~lines.filled)
    )
    return pa.StructArray.from_arrays(
        [weighted_sums / np.maximum(sizes, 1), line_scores], ["score", "line_scores"]
    )


def _quality_score_column(model: crf.LinearChainCRF) -> Column:
    @F.arrow_udf("score double, line_scores array<double>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                _score_texts(texts[chunk], model)
                for chunk in chunk_slices(texts, 1 << 20)
            )

    return score_batches(sanitise_text())


def score(docs: DataFrame, model: crf.LinearChainCRF) -> DataFrame:
    """Add each row's ``score`` and its ``line_scores``, the probability that each line is good.

    Scores depend only on the text. A line without words has a null score and zero weight, and null, empty
    or blank text scores 0.
    """
    scores = _quality_score_column(model)
    return docs.withColumns({name: scores[name] for name in ("score", "line_scores")})


def filter_by_quality(
    docs: DataFrame, model: crf.LinearChainCRF, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(_quality_score_column(model)["score"] >= threshold)
