"""Streaming metrics for monitoring fetch health and load quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosscurrent.functions.bitsets import bit_mask, block, count_set_bits
from crosscurrent.operators.cleaning import parse_records
from crosscurrent.operators.requests import is_error
from crosscurrent.schema import ENTITY_KEYS, Keys
from crosscurrent.sources.scratch import staged
from crosscurrent.sources.tables import (
    BY_FETCH_DAY,
    BY_FETCH_MONTH,
    Partitioning,
    Table,
)
from crosscurrent.streaming.batches import merge_batch, start


def _upsert_counts(report_table: Table, counts_df: DataFrame, keys: Keys) -> None:
    with staged(counts_df) as staged_df:
        if not report_table.exists() or not staged_df.isEmpty():
            report_table.upsert(staged_df, keys)


def maintain_load_audit(
    records: DataFrame, output: str, every: str | None = None, by: Keys = ENTITY_KEYS
) -> StreamingQuery:
    """Maintain ``daily_audit`` with counts of records, invalid fields and late rows per fetch day and metric.

    Each record is counted once, however late its duplicates arrive. ``seen_records`` stores the deduplication
    state as bitsets: one bit per record and counter, with one row per 64 positions of a response.
    """
    spark = records.sparkSession
    seen_table, audit_table = (
        Table(spark, f"{output}/{name}", BY_FETCH_MONTH)
        for name in ("seen_records", "daily_audit")
    )
    response_keys = [*by, "metric", "source", "fetched_at"]
    audit_keys = ["fetched_at", "metric"]
    conditions = {
        "n_records": F.lit(True),
        "n_bad_period": F.isnull("period"),
        "n_bad_value": F.isnull("value"),
        "n_rejected": F.isnotnull("reject_reason"),
        "n_late": F.col("loaded_at").cast("date") > F.col("fetched_at"),
    }
    last_loaded = F.max("last_loaded_at").alias("last_loaded_at")

    def merge_bitsets(df: DataFrame) -> DataFrame:
        return df.groupBy(*response_keys, "block").agg(
            *[F.bit_or(name).alias(name) for name in conditions], last_loaded
        )

    def recompute_daily_counts(
        updates_df: DataFrame, affected_months: list[str]
    ) -> None:
        affected_days = [
            F.lit(day).cast("date") for day in BY_FETCH_DAY.values_in(updates_df)
        ]
        affected_df = seen_table.read(affected_months).filter(
            F.col("fetched_at").isin(affected_days)
        )
        counts_df = affected_df.groupBy(*audit_keys).agg(
            *[count_set_bits(name).alias(name) for name in conditions], last_loaded
        )
        _upsert_counts(audit_table, counts_df, audit_keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        masks = [
            F.when(condition, bit_mask("pos")).alias(name)
            for name, condition in conditions.items()
        ]
        masks_df = parse_records(batch_df).select(
            *response_keys,
            block("pos"),
            *masks,
            F.col("loaded_at").alias("last_loaded_at"),
        )
        merge_batch(
            seen_table,
            merge_bitsets(masks_df),
            [*response_keys, "block"],
            merge_bitsets,
            recompute_daily_counts,
        )

    return start(records, process_batch, output, every)


def maintain_fetch_health(
    replies: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``fetch_health`` with reply, timeout, error and retry counts and latency per ten-minute window.

    Replies are deduplicated through ``seen_replies``. A streaming ``dropDuplicates`` would also work,
    but it shuffles all duplicates of a reply to one task and its state would grow without bound.
    """
    spark = replies.sparkSession
    seen_table = Table(
        spark, f"{output}/seen_replies", Partitioning("reply_day", "date(replied_at)")
    )
    health_table = Table(
        spark, f"{output}/fetch_health", Partitioning("reply_day", "date(window_start)")
    )

    def with_window_start(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "window_start", F.window("replied_at", "10 minutes")["start"]
        )

    def recompute_window_stats(updates_df: DataFrame, affected_days: list[str]) -> None:
        # Small enough to broadcast: at most 144 windows per affected day.
        window_starts_df = (
            with_window_start(updates_df).select("window_start").distinct()
        )
        affected_df = with_window_start(seen_table.read(affected_days)).join(
            F.broadcast(window_starts_df), "window_start", "left_semi"
        )
        stats_df = affected_df.groupBy("window_start").agg(
            F.count("*").alias("n_replies"),
            F.count_if(F.isnull("status")).alias("n_timeouts"),
            F.count_if(is_error(F.col("status"))).alias("n_errors"),
            F.count_if(F.col("attempt") > 1).alias("n_retries"),
            F.avg("elapsed_ms").alias("mean_ms"),
            F.max("elapsed_ms").alias("max_ms"),
        )
        _upsert_counts(health_table, stats_df, ["window_start"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The timestamp is part of the key because dataset names and attempt numbers repeat across runs.
        keys = ["dataset", "attempt", "replied_at"]
        merge_batch(
            seen_table,
            batch_df.distinct(),
            keys,
            lambda df: df.distinct(),
            recompute_window_stats,
        )

    return start(replies.drop("body"), process_batch, output, every)
