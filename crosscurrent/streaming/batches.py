"""Start streaming queries and merge their micro-batches into published tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crosscurrent.schema import Keys
from crosscurrent.sources.scratch import staged
from crosscurrent.sources.tables import Partitioning, Table


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with the new or changed rows of each micro-batch, checkpointing under ``output``.

    With a trigger interval such as ``every="1 minute"``, the query runs until stopped. Without one, it
    processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{output}/checkpoint").start()


def open_sink_table(
    spark: SparkSession, path: str, partitioning: Partitioning
) -> Table:
    """Open a sink table. ``partitioning`` applies only to a new table; an existing one keeps its own."""
    return (
        Table.open(spark, path)
        if Table(spark, path).exists()
        else Table(spark, path, partitioning)
    )


def merge_batch(
    table: Table,
    batch_df: DataFrame,
    keys: Keys,
    merge_rows: Callable[[DataFrame], DataFrame],
    after_merge: Callable[[DataFrame, list[str]], None] | None = None,
) -> None:
    """Merge a batch with one row per key into ``table``, then pass the batch and its partitions to ``after_merge``.

    ``merge_rows`` reduces the existing and incoming rows for each key to one row. With min, max or
    bitwise OR, the merge is idempotent and independent of arrival order. The table therefore acts as
    the stream's state store, and executors hold no state between batches.
    """
    with staged(batch_df) as updates_df:
        affected_partitions = table.partitioning.values_in(updates_df)
        if table.exists():
            existing_df = table.read(affected_partitions).join(
                updates_df, list(keys), "left_semi"
            )
            upsert_changes(
                table,
                merge_rows(existing_df.unionByName(updates_df)),
                existing_df,
                keys,
            )
        else:
            table.replace(updates_df)
        if after_merge:
            after_merge(updates_df, affected_partitions)


def upsert_changes(
    table: Table, updates_df: DataFrame, existing_df: DataFrame, keys: Keys
) -> None:
    """Upsert only the rows of ``updates_df`` that differ from ``existing_df``, since most refetches change nothing."""
    with staged(
        updates_df.subtract(existing_df.select(updates_df.columns))
    ) as changes_df:
        if not changes_df.isEmpty():
            table.upsert(changes_df, keys)
