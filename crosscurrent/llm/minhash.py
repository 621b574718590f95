"""Cluster near-duplicate documents using MinHash LSH with tensored banding.

Each distinct shingle set gets about twenty *half keys* of three minhashes each, and every pair of half
keys forms the key of one LSH table. Sets that share a key in any table are candidates, and every edge is
verified against the full sets. Tables are built in two levels: the shuffle groups sets into a *bucket* by
the first half of the key, and the task matches them on the second. Each set is therefore shuffled once
per half key rather than once per table.

Connected components need only a spanning tree, so buckets are never expanded into all pairs. Identical
sets are deduplicated first. Each remaining set is compared with its most likely match, which already
connects most components. In buckets that still span several components, the members outside the largest
one then probe all their candidates, a growing number per pass, until each candidate is in the same
component or ruled out. Large buckets are split into tiles, and no candidate is ever dropped.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.llm.components import connected_components
from crosscurrent.llm.rows import prepare_documents, deduplicate_by_key
from crosscurrent.llm.shingles import (
    Banding,
    Sketch,
    parity_sketch,
    shingle_sets,
    meets_jaccard_threshold,
)
from crosscurrent.llm.words import chunk_batches
from crosscurrent.operators.hot_keys import broadcast_if_small, join_salted, join_skewed
from crosscurrent.sources.scratch import Materializer, stage, workspace

_TILE_ROWS = 2000
_PAIRS_PER_BATCH = 100_000

# Number of candidates checked per set in the first pass, and the multiplier for each subsequent pass.
_INITIAL_QUOTA = 2
_QUOTA_GROWTH = 8


class _MinHashConfig(NamedTuple):
    width: int
    threshold: Fraction
    banding: Banding
    seed: int


class _TileMember(NamedTuple):
    """A probe (``seeks``) or target set in a tile. ``anchored`` marks the bucket's largest initial component."""

    seeks: bool
    anchored: bool
    doc_id: int
    component: int
    last_tried: int | None
    halves: list[int]
    sketch: Sketch


def _compute_signatures(docs: DataFrame, config: _MinHashConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text"):
            sets = shingle_sets(batch["text"], config.width)
            half_keys = config.banding.half_keys(sets, config.seed)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, sets)),
                    "digest": list(map(xxhash.xxh3_128_digest, sets)),
                    "halves": pa.ListArray.from_arrays(
                        half_keys.bounds, half_keys.values
                    ),
                    "sketch": list(map(parity_sketch, sets)),
                }
            )

    return docs.mapInArrow(
        hash_batches,
        "doc_id long, n_shingles long, digest binary, halves array<long>, sketch binary",
    )


def _find_duplicate_sets(signatures: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each ``doc_id`` whose shingle set duplicates a smaller id's, with the smallest id as ``partner``."""
    digests = signatures.filter(F.col("n_shingles") > 0).select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("partner"), F.count("*").alias("size")
    )
    duplicates = join_salted(
        digests, materialize(groups.filter(F.col("size") > 1)), ["digest"], "size"
    )
    return materialize(
        duplicates.filter(F.col("doc_id") != F.col("partner")).select(
            "doc_id", "partner"
        )
    )


def _find_candidate_sets(signatures: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the sets that can collide in an LSH table, with their shared ``halves`` and a likely ``partner``.

    Half keys unique to one set are skipped because they only produce singleton buckets. A half key's leader
    is its smallest id. The partner is the smaller id that leads the most of a set's half keys, if at least two.
    """
    half_keys = signatures.select("doc_id", F.explode("halves").alias("half"))
    key_stats = half_keys.groupBy("half").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    shared_keys = join_salted(
        half_keys, materialize(key_stats.filter(F.col("size") > 1)), ["half"], "size"
    )
    leader = F.nullif("leader", "doc_id")
    keys_by_doc = shared_keys.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("half")).alias("halves"),
        F.collect_list(leader).alias("leaders"),
        F.mode(leader, deterministic=True).alias("partner"),
    )
    n_partner_keys = F.size(
        F.filter("leaders", lambda leader_id: leader_id == F.col("partner"))
    )
    partner = F.when(n_partner_keys >= 2, F.col("partner")).alias("partner")
    return keys_by_doc.filter(F.size("halves") >= 2).select("doc_id", "halves", partner)


def _assign_buckets(sets: DataFrame) -> DataFrame:
    """Explode to one row per set and half key, the bucket ``key`` for all table keys that start with it."""
    return sets.withColumn("key", F.explode("halves"))


def _find_active_buckets(state: DataFrame) -> DataFrame:
    """Return buckets with multiple components and at least one active probe outside the ``anchor`` component."""
    component_counts = _assign_buckets(state).groupBy("key", "side", "component")
    component_counts = component_counts.agg(
        F.count("*").alias("size"), F.count_if("seeking").alias("n")
    )
    buckets = component_counts.groupBy("key").agg(
        F.sum("size").alias("size"),
        F.sum("n").alias("n"),
        F.max(F.struct("size", "side", "n")).alias("largest"),
        (F.min("component") != F.max("component")).alias("mixed"),
    )
    n_probes = (F.col("n") - F.col("largest.n")).alias("n_seekers")
    mixed_buckets = buckets.filter("mixed").select(
        "key", "size", F.col("largest.side").alias("anchor"), n_probes
    )
    return mixed_buckets.filter(F.col("n_seekers") > 0)


def _split_into_tiles(state: DataFrame, buckets: DataFrame) -> DataFrame:
    """Split each bucket into a grid where every probe (row) and member (column) share exactly one tile."""
    members = join_salted(
        _assign_buckets(state), buckets, ["key"], "size", salt=["doc_id"]
    )
    members = members.withColumn("anchored", F.col("side") == F.col("anchor"))
    roles = F.when(
        F.col("seeking") & ~F.col("anchored"), F.lit([False, True])
    ).otherwise(F.lit([False]))
    is_probe = F.col("seeks")
    n_rows, n_columns = (
        F.ceil(F.col(count_col) / _TILE_ROWS) for count_col in ("n_seekers", "size")
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.when(is_probe, n_rows).otherwise(n_columns))
    replica_indices = F.sequence(
        F.lit(0), F.when(is_probe, n_columns).otherwise(n_rows) - 1
    )
    tile_id = F.when(is_probe, salt * n_columns + F.col("across")).otherwise(
        F.col("across") * n_columns + salt
    )
    return (
        members.withColumn("seeks", F.explode(roles))
        .withColumn("across", F.explode(replica_indices))
        .select(
            "key",
            tile_id.alias("cell"),
            *_TileMember._fields[:-1],
            "n_shingles",
            "sketch",
        )
        .repartition("key", "cell")
        .sortWithinPartitions("key", "cell", "doc_id")
    )


def _iter_set_bits(mask: int) -> Iterator[int]:
    """Yield the positions of the set bits in ascending order."""
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _tile_candidates(
    tile: list[_TileMember], bucket_key: int, threshold: Fraction, quota: int
) -> Iterator[tuple]:
    """Yield each probe's next ``quota`` unchecked candidate pairs that pass the sketch filter, in id order.

    Two sets may share many table keys; they are paired only in the bucket of their smallest shared half key.
    """
    targets = [member for member in tile if not member.seeks]
    target_ids = [target.doc_id for target in targets]
    # Sets of targets are bitmasks. ``table_masks[half_key]`` holds those with the table key (bucket_key, half_key).
    table_masks = defaultdict(int)
    component_masks = defaultdict(int)
    anchor_mask = 0
    for index, target in enumerate(targets):
        anchor_mask |= target.anchored << index
        component_masks[target.component] |= 1 << index
        for half_key in target.halves:
            table_masks[half_key] |= 1 << index

    # Two sets meet the threshold only if their symmetric difference is at most this fraction of their summed sizes.
    numerator, denominator = ((1 - threshold) / (1 + threshold)).as_integer_ratio()
    for _, _, doc_id, component, last_tried, half_keys, sketch in (
        member for member in tile if member.seeks
    ):
        candidate_mask, excluded_mask = 0, component_masks[component] | ~(
            anchor_mask | (1 << bisect_right(target_ids, doc_id)) - 1
        )
        if last_tried is not None:
            excluded_mask |= (1 << bisect_right(target_ids, last_tried)) - 1
        for half_key in half_keys:
            if half_key > bucket_key:
                candidate_mask |= table_masks[half_key]
            elif half_key < bucket_key:
                excluded_mask |= table_masks[half_key]
        pairs = (
            (doc_id, candidate.doc_id)
            for candidate in map(
                targets.__getitem__, _iter_set_bits(candidate_mask & ~excluded_mask)
            )
            if sketch.least_difference(candidate.sketch) * denominator
            <= numerator * (sketch.size + candidate.sketch.size)
        )
        yield from islice(pairs, quota)


def _next_candidates(
    state: DataFrame, buckets: DataFrame, threshold: Fraction, quota: int
) -> DataFrame:
    """Return each probe's ``quota`` lowest-id unchecked candidates in other components, across all its buckets."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        pairs = set()
        for (bucket_key, _), tile in groupby(rows, key=lambda row: row[:2]):
            members = [_TileMember(*row[2:-2], Sketch.read(*row[-2:])) for row in tile]
            for pair in _tile_candidates(members, bucket_key, threshold, quota):
                pairs.add(pair)
                if len(pairs) == _PAIRS_PER_BATCH:
                    yield pa.record_batch(list(zip(*pairs)), ["doc_id", "partner"])
                    pairs = set()
        if pairs:
            yield pa.record_batch(list(zip(*pairs)), ["doc_id", "partner"])

    candidate_pairs = _split_into_tiles(state, buckets).mapInArrow(
        generate_pairs, "doc_id long, partner long"
    )
    rank = F.dense_rank().over(Window.partitionBy("doc_id").orderBy("partner"))
    return (
        candidate_pairs.withColumn("place", rank)
        .filter(F.col("place") <= quota)
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: _MinHashConfig
) -> DataFrame:
    """Filter materialized (``doc_id``, ``partner``) pairs to those whose full sets meet the Jaccard threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(chunk_batches(batches, "text"), "partner_text"):
            encoded_texts = pa.concat_arrays(
                [batch["text"], batch["partner_text"]]
            ).dictionary_encode()
            sets = shingle_sets(encoded_texts.dictionary, config.width)
            index_pairs = encoded_texts.indices.to_numpy().reshape(2, -1).T
            is_match = [
                meets_jaccard_threshold(sets[left], sets[right], config.threshold)
                for left, right in index_pairs
            ]
            yield batch.select(["doc_id", "partner"]).filter(is_match)

    def select_texts(id_col: str) -> DataFrame:
        return texts.join(
            broadcast_if_small(pairs.select(F.col(id_col).alias("doc_id"))),
            "doc_id",
            "left_semi",
        )

    partner_texts = select_texts("partner").toDF("partner", "partner_text")
    with_partner_text = join_skewed(
        pairs.select("doc_id", "partner"), partner_texts, ["partner"]
    )
    return with_partner_text.join(select_texts("doc_id"), "doc_id").mapInArrow(
        verify_batches, "doc_id long, partner long"
    )


def _update_components(state: DataFrame, components: DataFrame) -> DataFrame:
    labelled = state.drop("component").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _find_components(
    docs: DataFrame,
    signatures: DataFrame,
    config: _MinHashConfig,
    materialize: Materializer,
) -> DataFrame:
    duplicates = _find_duplicate_sets(signatures, materialize)
    distinct_signatures = signatures.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    candidates = materialize(
        _find_candidate_sets(distinct_signatures, materialize).join(
            signatures.select("doc_id", "n_shingles", "sketch"), "doc_id"
        )
    )
    texts = materialize(
        docs.join(
            broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
        )
    )
    edges = materialize(
        _verify_candidate_pairs(candidates.dropna(subset="partner"), texts, config)
    )
    components = connected_components(edges.union(duplicates), materialize)

    # ``side`` is a set's component after the initial edges. It fixes which sets probe which, so each probe's
    # candidates stay the same across passes and ``last_tried`` can act as a cursor.
    initial_cols = {
        "side": F.col("component"),
        "seeking": F.lit(True),
        "last_tried": F.lit(None).cast("long"),
    }
    state = materialize(
        _update_components(candidates.drop("partner"), components).withColumns(
            initial_cols
        )
    )
    quota = _INITIAL_QUOTA
    while (buckets := materialize(_find_active_buckets(state))).count():
        pairs = materialize(_next_candidates(state, buckets, config.threshold, quota))
        if not pairs.count():
            break
        if (
            edges := materialize(_verify_candidate_pairs(pairs, texts, config))
        ).count():
            components = connected_components(edges.union(components), materialize)
        active_probes = pairs.filter(F.col("place") == quota).select(
            "doc_id", F.col("partner").alias("last_tried")
        )
        if not active_probes.count():
            break
        state = _update_components(state.drop("last_tried"), components).join(
            active_probes, "doc_id", "left"
        )
        state = materialize(state.withColumn("seeking", F.isnotnull("last_tried")))
        quota = quota * _QUOTA_GROWTH
    return components


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 2e-5,
    seed: int = 0,
) -> DataFrame:
    """Cluster documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (true if ``doc_id`` equals ``component_id``). ASCII letters are lowercased. A text
    shorter than ``width`` words has one shingle; a null or blank text has none and never matches. Shingles are
    compared by 64-bit hash. ``miss_rate`` is the probability that candidate generation misses a pair exactly
    at the threshold; more similar pairs are missed far less often.
    """
    if width < 1 or not 0 < threshold <= 1 or miss_rate <= 0:
        raise ValueError(
            "width, threshold and miss_rate must be positive, and threshold at most 1"
        )
    config = _MinHashConfig(
        width, Fraction(str(threshold)), Banding.tuned(threshold, miss_rate), seed
    )
    docs = prepare_documents(docs)
    with workspace(docs.sparkSession) as materialize:
        signatures = materialize(_compute_signatures(docs, config))
        clustered = _update_components(
            signatures.select("doc_id", "n_shingles"),
            _find_components(docs, signatures, config, materialize),
        )
        clustered = clustered.withColumnRenamed("component", "component_id")
        return stage(
            clustered.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``near_duplicates`` cluster, preserving all columns."""
    duplicate_ids = (
        near_duplicates(docs, width, threshold).filter(~F.col("kept")).select("doc_id")
    )
    unique_docs = deduplicate_by_key(docs, "doc_id", "text")
    return unique_docs.join(
        broadcast_if_small(duplicate_ids),
        unique_docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
