"""Incrementally update the long table, the wide table and the annual totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosscurrent.operators import cleaning, extraction
from crosscurrent.operators.growth import with_yearly_change
from crosscurrent.operators.ownership import is_candidate_file, match_files_to_series
from crosscurrent.operators.reshape import series_annual_totals
from crosscurrent.plans.parallel import run_in_parallel
from crosscurrent.schema import ENTITY_KEYS, DEFAULT_CHANNEL_PAIR, Keys
from crosscurrent.sources.scratch import staged
from crosscurrent.sources.tables import BUCKETS, BY_PERIOD_YEAR, Table, by_entity
from crosscurrent.streaming.batches import (
    merge_batch,
    open_sink_table,
    start,
    upsert_changes,
)


def maintain_long(
    files: DataFrame,
    registry: DataFrame,
    output: str,
    every: str | None = None,
    by: Keys = ENTITY_KEYS,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Ingest envelope files into ``observations_long`` as they land, with keep-first deduplication.

    A series' first file may not have arrived yet, so each file is parsed using its own JSON keys. Invalid
    files go to ``quarantined_files`` and invalid records to ``rejected_records``.
    """
    spark = files.sparkSession
    long_table = open_sink_table(
        spark, f"{output}/observations_long", by_entity(buckets, by, BY_PERIOD_YEAR)
    )
    quarantine_table = Table(spark, f"{output}/quarantined_files")
    rejected_table = Table(spark, f"{output}/rejected_records")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scanned_df = extraction.scan_cells(batch_df.filter(is_candidate_file()))
        with staged(
            scanned_df.join(match_files_to_series(batch_df, registry, by), "file_name")
        ) as series_files_df:
            records = extraction.flatten(series_files_df, by)
            issue = F.coalesce(
                extraction.file_issue(), F.when(~extraction.has_keys(), "no_keys")
            )
            issues_df = series_files_df.select(
                *by, "metric", issue.alias("issue"), "file_name"
            ).dropna(subset="issue")
            deduplicated_df = cleaning.keep_first(cleaning.valid_records(records), by)
            run_in_parallel(
                spark,
                lambda: merge_batch(
                    long_table,
                    deduplicated_df,
                    cleaning.figure_keys(by),
                    lambda df: cleaning.keep_first(df, by),
                ),
                lambda: quarantine_table.append(issues_df, f"batch-{batch_id}"),
                lambda: rejected_table.append(
                    cleaning.rejected_records(records), f"batch-{batch_id}"
                ),
            )

    return start(files, process_batch, output, every)


def maintain_wide(
    records: DataFrame,
    output: str,
    every: str | None = None,
    metrics: Sequence[str] = tuple(DEFAULT_CHANNEL_PAIR.metrics),
    by: Keys = ENTITY_KEYS,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Upsert the publisher's latest figures into ``payments``; invalid records go to ``rejected_records``.

    The extra ``winners`` column stores the source record of each metric value, so that a late-arriving
    older fetch can fill in a null but never overwrite a newer value.
    """
    spark = records.sparkSession
    keys = [*by, "period"]
    wide_table = open_sink_table(
        spark, f"{output}/payments", by_entity(buckets, by, BY_PERIOD_YEAR)
    )
    rejected_table = Table(spark, f"{output}/rejected_records")

    def get_latest_records(df: DataFrame, order_keys: dict[str, Column]) -> DataFrame:
        latest_by_metric = F.struct(
            *[
                F.min(order_key).alias(metric)
                for metric, order_key in order_keys.items()
            ]
        )
        metric_records = [F.col("winners")[metric] for metric in metrics]
        return (
            df.groupBy(*keys)
            .agg(latest_by_metric.alias("winners"))
            .select(
                *keys,
                *[
                    record["value"].alias(metric)
                    for metric, record in zip(metrics, metric_records)
                ],
                F.array_max(
                    F.array(*[record["fetched_at"] for record in metric_records])
                ).alias("last_fetched_at"),
                "winners",
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_cols = {
            metric: F.when(F.col("metric") == metric, cleaning.latest_fetch_order_key())
            for metric in metrics
        }
        stored_cols = {metric: F.col("winners")[metric] for metric in metrics}
        updates_df = get_latest_records(cleaning.valid_records(batch_df), batch_cols)
        run_in_parallel(
            spark,
            lambda: merge_batch(
                wide_table,
                updates_df,
                keys,
                lambda df: get_latest_records(df, stored_cols),
            ),
            lambda: rejected_table.append(
                cleaning.rejected_records(batch_df), f"batch-{batch_id}"
            ),
        )

    return start(
        records.filter(F.col("metric").isin(*metrics)), process_batch, output, every
    )


def maintain_annual_growth(
    figures: DataFrame,
    output: str,
    every: str | None = None,
    by: Keys = ENTITY_KEYS,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Maintain each series' annual totals and year-over-year growth in ``annual_growth`` as cleaned figures arrive.

    A stateful aggregation keeps the running totals and emits those updated by each batch. Late data
    also changes the following year's growth, so growth is recomputed for all years of each affected series.
    """
    series_keys = [*by, "metric"]
    keys = [*series_keys, "yr"]
    annual_table = Table(
        figures.sparkSession, f"{output}/annual_growth", by_entity(buckets, by)
    )

    def with_growth(totals_df: DataFrame) -> DataFrame:
        return with_yearly_change(totals_df, {"yoy_pct": "total"}, series_keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not annual_table.exists():
            annual_table.replace(with_growth(batch_df))
            return
        with staged(batch_df) as updates_df:
            existing_df = annual_table.read(
                annual_table.partitioning.values_in(updates_df)
            ).join(updates_df, series_keys, "left_semi")
            totals_df = (
                existing_df.drop("yoy_pct")
                .join(updates_df, keys, "left_anti")
                .unionByName(updates_df)
            )
            upsert_changes(annual_table, with_growth(totals_df), existing_df, keys)

    return start(series_annual_totals(figures, by), process_batch, output, every)
