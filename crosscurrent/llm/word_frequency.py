"""Score texts by corpus word frequency, as a unigram baseline for other language models.

The baseline and the language model both consume ``language_model.encode`` output, so texts are read and
tokenized only once. A text's tokens are its words, keyed by the bytes of their subword ids, plus an end token.

The vocabulary grows with the corpus, so only a bounded number of the most frequent words is broadcast.
These would be hot keys in a join. The few remaining occurrences are scored by joining to the counts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.llm.subwords import RankTokenizer
from crosscurrent.llm.words import Ragged, chunk_batches
from crosscurrent.sources.scratch import stage, staged

_CHUNK_BYTES = 16 << 20
_MAX_BROADCAST_WORD_BYTES = 64


def _make_token_reader(
    tokenizer: RankTokenizer,
) -> Callable[[pa.BinaryArray], tuple[pa.BinaryArray, Ragged]]:
    """Return a function that maps encoded texts to a dictionary of distinct tokens and each text's indices into it."""
    opens_word = tokenizer.opens_word
    id_type = tokenizer.id_type

    def read_tokens(encoded: pa.BinaryArray) -> tuple[pa.BinaryArray, Ragged]:
        ids, text_offsets = Ragged.from_binary(encoded, id_type)
        word_offsets = np.flatnonzero(np.append(opens_word[ids], True))
        tokens = Ragged(ids, word_offsets).to_binary().dictionary_encode()
        return tokens.dictionary, Ragged(
            tokens.indices.to_numpy(), np.searchsorted(word_offsets, text_offsets)
        )

    return read_tokens


def count_words(encoded: DataFrame, tokenizer: RankTokenizer) -> DataFrame:
    """Return the occurrence count ``n`` of each ``word`` in the documents, including the end token."""
    read_tokens = _make_token_reader(tokenizer)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "ids", _CHUNK_BYTES):
            vocabulary, tokens = read_tokens(batch["ids"])
            yield pa.record_batch({"word": vocabulary, "n": np.bincount(tokens.values)})

    # These rows are already pre-aggregated, so shuffle them without another map-side aggregation.
    partial_counts = (
        encoded.select("ids")
        .mapInArrow(count_partition, "word binary, n long")
        .repartition("word")
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def frequency_scores(
    encoded: DataFrame,
    tokenizer: RankTokenizer,
    counts: DataFrame,
    smoothing: float = 0.1,
    max_broadcast_words: int = 500_000,
) -> DataFrame:
    """Score each document using materialized ``counts`` from ``count_words``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens found in ``counts``), ``train_tokens`` (N) and
    ``score``, the sum over its tokens of log10((n + smoothing) / (N + smoothing * (distinct tokens + 1))).
    A null or empty text contains only the end token. ``max_broadcast_words`` does not affect the results.
    """
    bucket = F.floor(8 * F.log2("n"))
    read_tokens = _make_token_reader(tokenizer)
    histogram = counts.groupBy(bucket).agg(F.count("*"), F.sum("n")).collect()
    n_distinct = 0
    n_total = 0
    min_bucket = float("inf")
    for bucket_id, n_words, n_occurrences in sorted(histogram, reverse=True):
        n_distinct = n_distinct + n_words
        n_total = n_total + n_occurrences
        min_bucket = bucket_id if n_distinct <= max_broadcast_words else min_bucket
    is_frequent = (bucket >= min_bucket) & (
        F.length("word") <= _MAX_BROADCAST_WORD_BYTES
    )
    frequent_counts = encoded.sparkSession.sparkContext.broadcast(
        counts.filter(is_frequent).toArrow().combine_chunks()
    )

    def score_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "ids", _CHUNK_BYTES):
            vocabulary, tokens = read_tokens(batch["ids"])
            n = (
                frequent_counts.value["n"]
                .take(pc.index_in(vocabulary, frequent_counts.value["word"]))
                .fill_null(0)
                .to_numpy()
            )
            gains = np.log10(1 + n / smoothing)
            rare_positions = np.flatnonzero((n == 0)[tokens.values])
            rare_offsets = np.searchsorted(rare_positions, tokens.bounds)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.lengths,
                    "n_known": tokens.lengths - np.diff(rare_offsets),
                    "gain": np.add.reduceat(gains[tokens.values], tokens.bounds[:-1]),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, vocabulary.take(tokens.values[rare_positions])
                    ),
                }
            )

    # A token's gain is its log probability minus that of an unseen token.
    schema = "doc_id long, n_tokens long, n_known long, gain double, rare array<binary>"
    with staged(
        encoded.select("doc_id", "ids").mapInArrow(score_frequent_words, schema)
    ) as partial_scores:
        # Both join sides read directly from an exchange, so AQE can still split a key that is skewed only in these texts.
        rare_words = partial_scores.select(
            "doc_id", F.explode("rare").alias("word")
        ).join(counts, "word")
        gain = F.log10(1 + F.col("n") / smoothing)
        rare_scores = rare_words.groupBy("doc_id").agg(
            F.count("*").alias("n_rare"), F.sum(gain).alias("rare_gain")
        )
        unseen_score = F.col("n_tokens") * F.log10(
            F.lit(smoothing / (n_total + smoothing * (n_distinct + 1)))
        )
        scores = partial_scores.join(rare_scores, "doc_id", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
            F.lit(n_total).cast("long").alias("train_tokens"),
            (unseen_score + F.col("gain") + F.zeroifnull("rare_gain")).alias("score"),
        )
        return stage(scores)
