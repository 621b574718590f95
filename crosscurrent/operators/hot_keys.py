"""Joins, aggregations and ranking for skewed data, where a group may be too large for one task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from crosscurrent.schema import Keys
from crosscurrent.sources.scratch import checkpoint

# Maximum row count for broadcasting a narrow table of keys.
MAX_BROADCAST_KEYS = 1_000_000

# Groups are split into salt buckets of _HOT_ROWS rows, or 1/_SALT_RESOLUTION of all rows in large groups if that
# is more. Fewer than _SALT_RESOLUTION groups can exceed one bucket, which bounds the broadcast table of hot keys.
_HOT_ROWS = 1000
_SALT_RESOLUTION = 50_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_KEYS else "merge")


def repartition_and_group(df: DataFrame, keys: Keys) -> GroupedData:
    """Rebalance and group by high-cardinality keys, keeping tasks small regardless of input split size.

    A plain ``groupBy`` first sorts or hashes each whole split, and a compressed split holds many millions of
    records. Here rows stream into a shuffle, which adaptive query execution (AQE) divides into partitions of its
    advisory size. Partitioning on a hash column rather than the keys themselves lets Spark still split a hot group.
    """
    return (
        df.withColumn("_share", F.hash(*keys))
        .hint("rebalance", "_share")
        .groupBy(*keys)
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Join rows to their group's aggregate while allowing Spark to split skewed partitions.

    AQE splits a skewed join only if both sides come directly from an exchange. With plain equality
    the aggregate reuses its partitioning and gets no exchange; null-safe equality forces one.
    """
    renames = {key: f"_summary_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(summary_key))
        for key, summary_key in renames.items()
    ]
    return df.join(summary.withColumnsRenamed(renames), join_condition, how).drop(
        *renames.values()
    )


def join_salted(
    df: DataFrame,
    summary: DataFrame,
    keys: Keys,
    size_col: str,
    how: str = "inner",
    salt: Keys = (),
    hint: str = "",
) -> DataFrame:
    """Join like ``join_summary``, salting the hot keys identified by the summary's ``size_col`` column.

    Large groups are salted in proportion to their size, so they spread across the cluster regardless of AQE settings.
    The salt is a hash of the ``salt`` columns (all columns by default), so these should vary within a group.
    ``hint`` is an optional join strategy hint for the summary.
    """
    salted, replicated = _add_salt(
        df, summary, keys, summary.select(*keys, F.col(size_col).alias("_size")), salt
    )
    return join_summary(
        salted, replicated.hint(hint) if hint else replicated, [*keys, "_salt"], how
    ).drop("_salt")


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Join like ``join_salted`` to any table with few rows per key. Reads ``df`` twice, first to count rows per key."""
    salted, replicated = _add_salt(
        df, lookup, keys, df.groupBy(*keys).agg(F.count("*").alias("_size")), ()
    )
    return join_summary(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _add_salt(
    df: DataFrame, lookup: DataFrame, keys: Keys, group_sizes: DataFrame, salt: Keys
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with one ``_salt`` bucket per row, and ``lookup`` replicated across each key's buckets."""
    # Equal keys produce the same hash only if they have the same type on both sides.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    large_groups = (
        group_sizes.filter(F.col("_size") > _HOT_ROWS)
        .groupBy(key_hash.alias("_group"))
        .agg(F.sum("_size").alias("_size"))
    )
    bucket_size = F.greatest(
        F.lit(_HOT_ROWS), large_groups.agg(F.sum("_size") / _SALT_RESOLUTION).scalar()
    )
    hot_keys = large_groups.select(
        "_group", F.ceil(F.col("_size") / bucket_size).alias("_pieces")
    )
    hot_keys, n_buckets = F.broadcast(
        hot_keys.filter(F.col("_pieces") > 1)
    ), F.coalesce("_pieces", F.lit(1))

    def with_salt(side: DataFrame, bucket: Column) -> DataFrame:
        return side.join(hot_keys, key_hash == F.col("_group"), "left").select(
            *side.columns, bucket.alias("_salt")
        )

    replicated = with_salt(lookup, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return with_salt(df, F.pmod(F.hash(*(salt or df.columns)), n_buckets)), replicated


def number_rows(df: DataFrame, by: Keys, order_by: Keys) -> DataFrame:
    """Add a 1-based ``row_no`` per group, sorted by ``order_by``, and the group size ``n_rows``. Null keys form a group.

    A window function would sort each group in a single task. Range partitioning instead splits large
    groups across partitions, and the window runs only over the per-partition counts.
    """
    ordered = df.repartitionByRange(*by, *order_by).sortWithinPartitions(*by, *order_by)
    # Range boundaries are sampled, so checkpoint to ensure both reads below see the same result.
    indexed = checkpoint(
        ordered.withColumns(
            {
                "_piece": F.struct(*by, F.spark_partition_id().alias("_range")),
                "_slot": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*[F.col("_piece")[name] for name in by])
    partition_stats = indexed.groupBy("_piece").agg(
        F.count("*").alias("size"), F.max("_slot").alias("last_slot")
    )
    offsets = partition_stats.select(
        "_piece",
        (
            F.sum("size").over(group_window.orderBy("last_slot")) - F.col("last_slot")
        ).alias("_shift"),
        F.sum("size").over(group_window).alias("n_rows"),
    )
    numbered = indexed.join(offsets, "_piece").withColumn(
        "row_no", F.col("_slot") + F.col("_shift")
    )
    return numbered.select(*df.columns, "row_no", "n_rows")


def exact_quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Return aggregates for linearly interpolated quantiles of rows that ``number_rows`` ordered by ``column``."""

    def quantile(probability: float) -> Column:
        weight = 1 - F.abs(F.col("row_no") - 1 - probability * (F.col("n_rows") - 1))
        return F.sum(F.when(weight > 0, weight * F.col(column)))

    return [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
