"""Train a causal self-attention model on a corpus and use it to score documents.

Training makes one pass over every token of every training document. Documents are hash-partitioned into
shards of a few million tokens and processed in waves. Shards in a wave start from the same weights and
train in parallel, after which their weights are averaged. The first wave is a single shard, which gives
later waves a shared initialisation. Each wave is about sixteen times the size of the previous one, so
the number of waves is logarithmic in the corpus size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.llm.attention import AttentionModel
from crosscurrent.llm.rows import prepare_documents
from crosscurrent.llm.subwords import RankTokenizer, make_task_encoder
from crosscurrent.llm.vocabulary import CONTEXTS, Vocabulary
from crosscurrent.llm.words import Ragged, chunk_batches

_WAVE_GROWTH = 16


def encode(docs: DataFrame, tokenizer: RankTokenizer) -> DataFrame:
    """Return each ``doc_id`` with the subword ``ids`` of its ASCII-lowercased text, followed by the end token.

    Training reads the result several times, so materialize it first.
    """
    encoder = make_task_encoder(docs.sparkSession, tokenizer)

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text", 12 << 20):
            ids = encoder(pc.ascii_lower(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids.to_binary()})

    return prepare_documents(docs).mapInArrow(encode_texts, "doc_id long, ids binary")


def _context_counts(encoded: DataFrame, vocab_size: int, id_type: str) -> np.ndarray:
    """Count the occurrences of each token id in each context across all rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size * CONTEXTS, np.int64)
        for batch in chunk_batches(batches, "ids", 256 << 10):
            # Every document ends with the end token, so it precedes each first token regardless of batching.
            ids = Ragged.from_binary(batch["ids"], id_type).values
            np.add.at(
                counts, ids.astype(np.int64) * CONTEXTS + np.roll(ids, 1) % CONTEXTS, 1
            )
        cells = np.flatnonzero(counts > 0)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    totals = (
        encoded.select("ids")
        .mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n"))
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), vocab_size * CONTEXTS
    ).reshape(vocab_size, CONTEXTS)


def _train_and_average_shards(
    model: AttentionModel, shards: DataFrame, id_type: str, seed: int
) -> AttentionModel:
    """Train on every shard and average each weight row over the shards that updated it."""
    weight_cols = [f"weight_{column}" for column in range(model.table.shape[1])]

    def train_shard(shard: pa.Table) -> pa.Table:
        ids = Ragged.from_binary(
            shard.sort_by("lot")["ids"].combine_chunks(), id_type
        ).values
        table = model.trained_on(ids, seed).table
        updated_rows = np.flatnonzero((table != model.table).any(axis=1))
        return pa.table([updated_rows, *table[updated_rows].T], ["row", *weight_cols])

    shard_weights = shards.groupBy("shard").applyInArrow(
        train_shard, ", ".join(["row long", *[f"{name} float" for name in weight_cols]])
    )
    means = [(F.sum(name) / F.count("*")).cast("float") for name in weight_cols]
    row_indices, *weights = shard_weights.groupBy("row").agg(*means).toArrow().columns
    averaged_table = model.table.copy()
    averaged_table[row_indices.to_numpy()] = np.column_stack(weights)
    return model._replace(table=averaged_table)


def train(
    encoded: DataFrame,
    tokenizer: RankTokenizer,
    width: int = 8,
    window: int = 16,
    shard_ids: int = 4_000_000,
    seed: int = 0,
) -> AttentionModel:
    """Train a model on the output of ``encode``. The result is independent of row order and partitioning.

    With the default ``width`` and ``window``, training and scoring together take about a microsecond per token.
    Only fixed-size counts and weights are collected to the driver. Empty input gives a uniform distribution.
    """
    counts = _context_counts(encoded, tokenizer.end_id + 1, tokenizer.id_type)
    model = AttentionModel.untrained(
        Vocabulary.from_counts(counts), width, window, seed
    )
    n_shards = math.ceil(counts.sum() / shard_ids)
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    sharded = encoded.select(
        "ids", doc_hash.alias("lot"), F.pmod(doc_hash, max(n_shards, 1)).alias("shard")
    )
    wave_start, wave_end = 0, 1
    while wave_start < n_shards:
        # Merge a small final wave into the previous one, as it would otherwise undo that wave's averaging.
        wave_end = n_shards if wave_start and n_shards < 2 * wave_end else wave_end
        model = _train_and_average_shards(
            model,
            sharded.filter(F.col("shard").between(wave_start, wave_end - 1)),
            tokenizer.id_type,
            seed,
        )
        wave_start = wave_end
        wave_end = wave_end * _WAVE_GROWTH
    return model


def score(
    encoded: DataFrame,
    tokenizer: RankTokenizer,
    model: AttentionModel,
    overlap: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_subwords`` and ``score`` (the text's log10 probability) for each row of ``encode``.

    Every token is scored once, with at least ``overlap`` tokens of context where available. A null or
    empty text gets the probability of the end token alone.
    """
    if not 0 <= overlap < model.window:
        raise ValueError("the overlap must be shorter than the model's window")
    id_type = tokenizer.id_type

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "ids"):
            sequences = Ragged.from_binary(batch["ids"], id_type)
            scores = model.log_probabilities(sequences, overlap) / math.log(10)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_subwords": sequences.lengths,
                    "score": scores,
                }
            )

    return encoded.select("doc_id", "ids").mapInArrow(
        score_texts, "doc_id long, n_subwords long, score double"
    )
