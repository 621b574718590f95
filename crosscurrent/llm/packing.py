"""Pack documents into training sequences by Karmarkar-Karp multiway differencing.

A document is split only if it exceeds the capacity, and each full-length piece becomes its own sequence. The
remainders are hash-partitioned into shards of about a thousand, and each shard is packed into as few
balanced sequences as differencing allows. A task processes only one shard at a time.
"""

import heapq
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.llm.rows import sanitise_text
from crosscurrent.llm.subwords import JsonTokenizer, make_task_encoder
from crosscurrent.llm.words import (
    Ragged,
    lengths_to_offsets,
    chunk_batches,
    run_indices,
    concat_ranges,
)

CAPACITY = 2048

# Larger shards take longer per piece without improving packing efficiency.
_SHARD_PIECES = 1024
_SEQUENCES_PER_SHARD = 1 << 24
_NEARLY_FULL_RATIO = 63 / 64

# Estimate used to size the shards before tokenisation; an inaccurate value only affects shard size.
_BYTES_PER_TOKEN = 3


def partition_by_differencing(
    sizes: list[int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into balanced windows, returned as (load, item indices) in ascending order of load.

    Each item starts as its own partition. The two partitions with the largest load spread are merged,
    pairing the heaviest window of one with the lightest of the other, until one partition remains.
    Empty windows are not stored, so only the lightest stored windows of the two are ever combined.
    """
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tie_break, windows), (_, _, other_windows) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        overlap = max(len(windows) + len(other_windows) - n_windows, 0)
        merged = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(windows[:overlap], reversed(other_windows[:overlap]))
        ]
        del windows[:overlap]
        for window in merged + other_windows[overlap:]:
            insort(windows, window)
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(heap, (min_load - windows[-1][0], tie_break, windows))
    return heap[0][2] if heap else []


def pack_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bin-pack items into windows of at most ``capacity`` and return the item indices of each window.

    The window count starts at its lower bound. While any window overflows, nearly full windows are
    finalised and the remaining items are partitioned again. If no window is nearly full, the count
    increases by the number of windows needed to hold the overflow.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    n_windows = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    finalised, pending = [], list(range(len(sizes)))
    while True:
        partition = partition_by_differencing(
            [sizes[item] for item in pending], n_windows - len(finalised)
        )
        windows = [
            (load, [pending[index] for index in indices]) for load, indices in partition
        ]
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return finalised + [items for _, items in windows]
        if nearly_full := [
            items
            for load, items in windows
            if _NEARLY_FULL_RATIO * capacity <= load <= capacity
        ]:
            finalised, pending = finalised + nearly_full, sorted(
                set(pending).difference(*nearly_full)
            )
        else:
            n_windows += -(-overflow // capacity)


def split_into_pieces(
    docs: DataFrame, tokenizer: JsonTokenizer, capacity: int = CAPACITY, seed: int = 0
) -> DataFrame:
    """Tokenise each row and split it into pieces of at most ``capacity`` tokens.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens``, token ``ids``
    as little-endian uint32 values, and a ``shard``. Null or empty text yields one piece containing the end
    token. Rows are not deduplicated by id, since a mixture repeats documents on purpose.
    """
    expected_pieces = 1 + F.floor(
        F.zeroifnull(F.octet_length("text")) / (capacity * _BYTES_PER_TOKEN)
    )
    counts_by_id = docs.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), F.sum(expected_pieces).alias("n_pieces")
    )
    n_pieces, max_rows_per_id = counts_by_id.agg(
        F.zeroifnull(F.sum("n_pieces")), F.zeroifnull(F.max("n_rows"))
    ).first()
    # Rows with the same id hash to the same shard. Salt by row position if that would cause skew.
    salt = (
        F.monotonically_increasing_id()
        if max_rows_per_id > _SHARD_PIECES // 16
        else F.lit(0)
    )
    encode = make_task_encoder(docs.sparkSession, tokenizer)

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers are reused. Release memory that earlier jobs left in Arrow's pool, as the word cache cannot use it.
        pa.default_memory_pool().release_unused()
        for batch in chunk_batches(batches, "text", 1 << 20):
            ids = encode(batch["text"])
            piece_counts = -(-ids.lengths // capacity)
            row_indices = run_indices(piece_counts)
            start = concat_ranges(0, piece_counts) * capacity
            length = np.minimum(ids.lengths[row_indices] - start, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": ids.lengths[row_indices],
                    "ids": Ragged(
                        ids.values.astype("<u4", copy=False), lengths_to_offsets(length)
                    ).to_binary(),
                    "lot": batch["lot"].take(row_indices),
                }
            )

    doc_hash = F.xxhash64("doc_id", salt, F.lit(seed)).alias("lot")
    texts = docs.select(
        F.col("doc_id").cast("long"), doc_hash, sanitise_text().alias("text")
    )
    pieces = texts.mapInArrow(
        tokenise_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary, lot long",
    )
    return pieces.withColumn(
        "shard", F.pmod(F.xxhash64("lot", "start"), n_pieces // _SHARD_PIECES + 1)
    ).drop("lot")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack the output of ``split_into_pieces``, replacing ``shard`` with a ``sequence_id`` and an ``offset`` within it.

    Offsets start at 0 and leave no gaps. Sequence ids are unique but not consecutive. All other columns pass
    through a single shuffle, so drop ``ids`` first if only the plan is needed. Ties are broken by ``doc_id``
    and ``start``.
    """

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "ascending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        lengths = shard["length"].to_numpy()
        partial = np.flatnonzero(lengths != capacity)
        full = np.flatnonzero(lengths == capacity)
        windows = [
            partial[items]
            for items in pack_windows(lengths[partial].tolist(), capacity)
        ] + list(full[:, None])
        order = np.concatenate(windows)
        piece_counts = np.array([len(items) for items in windows])
        window_indices = run_indices(piece_counts)
        shard_offsets = lengths_to_offsets(lengths[order])[:-1]
        return (
            shard.take(order)
            .append_column(
                "sequence_id",
                [shard["shard"][0].as_py() * _SEQUENCES_PER_SHARD + window_indices],
            )
            .append_column(
                "offset",
                [
                    shard_offsets
                    - shard_offsets[lengths_to_offsets(piece_counts)[window_indices]]
                ],
            )
        )

    pieces = pieces.drop("sequence_id", "offset")
    output_schema = pieces.withColumns(
        {name: F.col("length") for name in ("sequence_id", "offset")}
    ).schema
    return pieces.groupBy("shard").applyInArrow(pack_shard, output_schema).drop("shard")


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, piece start ``offsets`` and token ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = F.rpad(ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )
