"""Audit fetched records: count kept, rejected and duplicate records, and sample them for inspection."""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.functions.bitsets import bit_mask, block, count_set_bits
from crosscurrent.functions.cells import parse_period, parse_value
from crosscurrent.operators.cleaning import parse_records
from crosscurrent.operators.hot_keys import join_salted
from crosscurrent.schema import ENTITY_KEYS, Keys
from crosscurrent.sources.scratch import checkpoint, stage

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def load_audit(records: DataFrame, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Count the rejected, duplicate, kept and redelivered records in each series.

    Two grouping sets run in a single pass: by block of file positions, to count distinct
    records, and by valid period, to count distinct figures.
    """
    series_keys = [*by, "metric"]
    is_valid = F.col("reject_reason").isNull()
    parsed = parse_records(records).select(
        *series_keys,
        "source",
        block("pos"),
        F.when(is_valid, F.col("period")).alias("period"),
        bit_mask("pos").alias("seen"),
        F.when(~is_valid, bit_mask("pos")).alias("rejected"),
    )
    grouped = parsed.groupingSets(
        [[*series_keys, "source", "block"], [*series_keys, "period"]],
        *series_keys,
        "source",
        "block",
        "period",
    ).agg(
        F.count("*").alias("n_rows"),
        F.bit_or("seen").alias("seen"),
        F.bit_or("rejected").alias("rejected"),
    )
    is_file_group = F.col("source").isNotNull()
    counts = grouped.groupBy(*series_keys).agg(
        F.count_distinct("source").alias("n_files"),
        F.sum(F.when(is_file_group, F.col("n_rows"))).alias("n_rows"),
        count_set_bits(F.when(is_file_group, F.col("seen"))).alias("n_records"),
        count_set_bits(F.when(is_file_group, F.col("rejected"))).alias("n_rejected"),
        F.count("period").alias("n_kept"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    return counts.select(
        *series_keys,
        "n_files",
        "n_records",
        "n_rejected",
        (F.col("n_records") - F.col("n_rejected") - F.col("n_kept")).alias(
            "n_duplicates"
        ),
        "n_kept",
        (F.col("n_rows") - F.col("n_records")).alias("n_redelivered"),
        "first_period",
        "last_period",
    )


def refetch_overlap(records: DataFrame, by: Keys = ENTITY_KEYS) -> DataFrame:
    """Return row counts and approximate distinct figure counts (monthly and cumulative) per metric and fetch month.

    Each month has one HyperLogLog sketch, so the cumulative count comes from a union of sketches.
    """
    parsed = records.select(
        *by,
        "metric",
        F.trunc("fetched_at", "month").alias("fetch_month"),
        parse_period(F.col("period_raw")).alias("period"),
    )
    figure_hash = F.when(F.col("period").isNotNull(), F.xxhash64(*by, "period"))
    monthly_sketches = parsed.groupBy("metric", "fetch_month").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(figure_hash, _SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("metric").orderBy("fetch_month")
    )
    return monthly_sketches.select(
        "metric",
        "fetch_month",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("approx_figures"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_figures_to_date"),
    )


def frequent_rejected_values(records: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the raw strings that each account for at least ``min_percent`` of the unparseable values.

    Frequent strings are combined map-side and rare ones spread evenly across partitions, so the counts can be exact.
    """
    raw_value = F.col("value_raw")
    invalid = records.filter(raw_value.isNotNull() & parse_value(raw_value).isNull())
    counts = invalid.groupBy(raw_value).agg(F.count("*").alias("approx_count"))
    counts_with_total = counts.withColumn(
        "n_invalid", counts.agg(F.sum("approx_count")).scalar()
    )
    return counts_with_total.filter(
        F.col("approx_count") * 100 >= F.col("n_invalid") * min_percent
    )


def stratified_sample(
    records: DataFrame, size: int = 100, seed: int = 0, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Return a deterministic uniform sample of ``size`` distinct records per metric and validity status.

    The records with the smallest hashes are selected. Bitsets count and deduplicate the records, and only
    candidates below a hash threshold are ranked, which avoids shuffling or sorting an entire stratum.
    """
    stratum_keys = ["metric", "is_valid"]
    record_keys = [*by, "metric", "source", "pos"]
    bitsets = checkpoint(
        parse_records(records)
        .groupBy(
            *by,
            "metric",
            "source",
            block("pos"),
            F.col("reject_reason").isNull().alias("is_valid"),
        )
        .agg(F.bit_or(bit_mask("pos")).alias("seen"))
    )
    stratum_sizes = bitsets.groupBy(*stratum_keys).agg(
        count_set_bits("seen").alias("stratum_size")
    )
    hashed = (
        join_salted(bitsets, stratum_sizes, stratum_keys, "stratum_size")
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.bit_get("seen", "offset") == 1)
        .withColumn("pos", F.col("block") * 64 + F.col("offset"))
        .select(*record_keys, "is_valid", "stratum_size")
        .withColumn("lot", F.xxhash64(F.lit(seed), *record_keys) / 2.0**64 + 0.5)
    )
    rank = F.row_number().over(
        Window.partitionBy(*stratum_keys).orderBy("lot", *record_keys)
    )
    (expected_count,) = stratum_sizes.agg(
        F.zeroifnull(F.sum(F.least("stratum_size", F.lit(size))))
    ).first()
    # Oversampling by 2x almost always suffices; otherwise, double the threshold until the sample is complete.
    for attempt in itertools.count(1):
        candidates = hashed.filter(
            F.col("lot") * F.col("stratum_size") <= size * 2**attempt
        )
        sampled_keys = stage(
            candidates.withColumn("place", rank).filter(F.col("place") <= size)
        )
        if sampled_keys.count() == expected_count:
            break
    sample = records.join(sampled_keys, record_keys)
    return sample.select(
        *record_keys,
        "fetched_at",
        "period_raw",
        "value_raw",
        "is_valid",
        "stratum_size",
    ).distinct()
