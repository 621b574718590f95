"""Create, update and retract crossover alerts as records arrive for the two channels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crosscurrent.operators.cleaning import file_order_key, valid_records
from crosscurrent.operators.crossovers import first_months_ahead
from crosscurrent.schema import DEFAULT_CHANNEL_PAIR, ChannelPair
from crosscurrent.sources.tables import BUCKETS, Table, by_entity
from crosscurrent.streaming.batches import merge_batch, start


def maintain_crossover_alerts(
    records: DataFrame,
    output: str,
    every: str | None = None,
    rivals: ChannelPair = DEFAULT_CHANNEL_PAIR,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Maintain ``alerts`` with the first period in which the challenger leads by value for each entity.

    ``paired_values`` stores each channel's first valid record per period, regardless of arrival time.
    A late record can invalidate a crossover, so alerts are recomputed for every entity in a batch.
    Both tables are hash-partitioned by entity into ``buckets``, and a batch reads only the affected ones.
    """
    spark = records.sparkSession
    keys = ["entity_id", "period"]
    pairs_table = Table(spark, f"{output}/paired_values", by_entity(buckets))
    alerts_table = Table(spark, f"{output}/alerts", pairs_table.partitioning)

    def get_first_records(df: DataFrame, order_keys: list[Column]) -> DataFrame:
        agg_exprs = [
            F.min(order_key).alias(metric)
            for metric, order_key in zip(rivals.values, order_keys)
        ]
        return df.groupBy(*keys).agg(*agg_exprs)

    def recompute_alerts(updates_df: DataFrame, affected_partitions: list[str]) -> None:
        history_df = pairs_table.read(affected_partitions).join(
            updates_df, "entity_id", "left_semi"
        )
        values_df = history_df.withColumns(
            {metric: F.col(metric)["value"] for metric in rivals.values}
        )
        recomputed_df = first_months_ahead(values_df, 1, rivals)
        if not alerts_table.exists():
            alerts_table.replace(recomputed_df)
        elif affected_partitions:
            unaffected_df = alerts_table.read(affected_partitions).join(
                updates_df, "entity_id", "left_anti"
            )
            alerts_table.replace_partitions(
                unaffected_df.unionByName(recomputed_df), also=affected_partitions
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_cols = [
            F.when(F.col("metric") == metric, file_order_key())
            for metric in rivals.values
        ]
        stored_cols = [F.col(metric) for metric in rivals.values]
        merge_batch(
            pairs_table,
            get_first_records(valid_records(batch_df), batch_cols),
            keys,
            lambda df: get_first_records(df, stored_cols),
            recompute_alerts,
        )

    return start(
        records.filter(F.col("metric").isin(rivals.values)),
        process_batch,
        output,
        every,
    )
