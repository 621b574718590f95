"""Mix corpus sources to target weights by capped water-filling, using only DataFrame functions.

Sizes are word counts. The budget is allocated to sources by weight, but no source is repeated more than
``max_epochs`` times: any excess is redistributed to the others. Each source contributes all its documents
once per full epoch, and fills the partial epoch with the documents that come first in a seeded order.

Sources stay in DataFrames throughout, so there may be millions of them and their sizes may be heavily skewed.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.operators.hot_keys import join_salted, join_summary, number_rows
from crosscurrent.sources.scratch import stage, workspace

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_BROADCAST_BYTES = 32 << 20
_QUOTA_OVERHEAD_BYTES = 128


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources, including the null source, get ``default``."""
    map_args = [
        F.lit(value)
        for name, weight in weights.items()
        for value in (name, float(weight))
    ]
    weight_map = F.create_map(*map_args).cast("map<string,double>")
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight_map[F.col("source")], F.lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(
            sources.withColumn("unnamed", F.isnull("source")), [], ["unnamed", "source"]
        )
        weight_index = ((F.col("row_no") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.get(F.lit(list(map(float, weights))), weight_index).alias("weight")
        )

    return add_weights


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words, which is 0 for null or blank text."""
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    )
    return docs.select("doc_id", "source", word_count.cast("long").alias("size"))


def _sampling_key(seed: int) -> Column:
    """Return a seeded hash of ``doc_id``, scaled to [0, 1], that orders documents for sampling."""
    return F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5


class Mixture(NamedTuple):
    """A sampling plan for a corpus.

    ``quotas`` has one row per ``source``, with its ``source_size``, ``target`` size, number of full
    ``epochs`` and ``last_draw``, the sampling key cutoff for the partial epoch.
    """

    quotas: DataFrame
    seed: int

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target`` and ``copies`` to rows with the ``doc_id`` and ``source`` of the plan."""
        passthrough_names = [
            name
            for name in rows.columns
            if name.lower() not in ("source_size", "target", "copies")
        ]
        passthrough_cols = [
            F.col("row")[name].alias(name) for name in passthrough_names
        ]
        return self._with_quotas(rows).select(
            *passthrough_cols, "source_size", "target", "copies"
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the sampled corpus, with each row unchanged and repeated once per assigned copy."""
        copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return self._with_quotas(docs).select("row", copies).select("row.*")

    def _with_quotas(self, rows: DataFrame) -> DataFrame:
        wrapped = rows.select(
            "source", _sampling_key(self.seed).alias("draw"), F.struct("*").alias("row")
        )
        (n_bytes,) = self.quotas.agg(
            F.sum(F.zeroifnull(F.octet_length("source")) + _QUOTA_OVERHEAD_BYTES)
        ).first()
        if (n_bytes or 0) <= _BROADCAST_BYTES:
            joined = join_summary(wrapped, F.broadcast(self.quotas), ["source"])
        else:
            joined = join_salted(
                wrapped, self.quotas, ["source"], "n_docs", salt=["draw"]
            )
        in_partial_epoch = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))
        return joined.withColumn(
            "copies", F.col("epochs") + in_partial_epoch.cast("long")
        )


def _water_fill(sources: DataFrame, budget_share: float, max_epochs: float) -> Column:
    """Compute each source's target size, raising the allocation per unit weight until no more sources hit their cap."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, None
    while True:
        capped = (weight > 0) & (weight * level >= cap)
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(capped, cap))),
            F.sum(F.when(~capped, weight)),
            F.count_if(capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return F.least(cap, weight * level)
        level = max(level, (budget_share * total_size - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def _compute_sampling_cutoffs(
    keyed_docs: DataFrame, slices: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the largest sampling key in each source's partial epoch. A document is included if over half of it fits.

    Cumulative sums run first over a source's slices of the key range and then over the documents of the
    slice in which the epoch ends, which avoids sorting an entire source.
    """

    def preceding_size(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("size")

    remainders = targets.select(
        "source",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("wanted"),
    )
    budgets = join_summary(slices, remainders, ["source"]).withColumn(
        "room", F.col("wanted") - preceding_size("slice")
    )
    budgets = budgets.filter(F.col("room") > 0)
    full_slices = budgets.filter(F.col("room") >= F.col("size")).select(
        "source", "draw"
    )
    boundary_slices = budgets.filter(F.col("room") < F.col("size")).select(
        "source", "slice", "room"
    )
    boundary_docs = join_summary(keyed_docs, boundary_slices, ["source", "slice"])
    selected = (
        boundary_docs.groupBy("source", "room", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("fits", preceding_size("draw") + F.col("size") / 2 < F.col("room"))
        .filter("fits")
    )
    return (
        full_slices.union(selected.select("source", "draw"))
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )


def plan_mixture(
    sizes: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture with a budget of ``budget_share`` times the total word count.

    ``sizes`` is the output of ``compute_document_sizes`` and is read twice.

    Documents are never split, so a source misses its target by at most half a document, and none is sampled
    more than ``max_epochs`` times, rounded up. The null source is treated like any other. A source with no
    words or no positive weight is not sampled, and if all others are capped the mixture stays below the
    budget. Rows are not deduplicated; rows that share an id, including null, are sampled together. The
    result depends on the seed, but not on row order or partitioning.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    n_slices = math.isqrt(sizes.count()) + 1
    keyed_docs = sizes.select(
        "source",
        "size",
        _sampling_key(seed).alias("draw"),
        F.floor(_sampling_key(seed) * n_slices).alias("slice"),
    )
    with workspace(sizes.sparkSession) as materialise:
        aggregates = [
            F.sum("size").alias("size"),
            F.count("*").alias("n_docs"),
            F.max("draw").alias("draw"),
        ]
        slices = materialise(keyed_docs.groupBy("source", "slice").agg(*aggregates))
        sources = slices.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.sum("n_docs").alias("n_docs")
        )
        sources = materialise(
            weighting(sources).withColumn(
                "weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
            )
        )
        epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        targets = sources.withColumn(
            "target", _water_fill(sources, budget_share, max_epochs)
        )
        targets = targets.withColumn("epochs", epochs)
        return Mixture(
            stage(
                join_summary(
                    targets,
                    _compute_sampling_cutoffs(keyed_docs, slices, targets),
                    ["source"],
                    "left",
                )
            ),
            seed,
        )
