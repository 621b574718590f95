"""Match archived files to series by file name prefix.

A series owns the files named ``PREFIX*_*.json`` for any of its prefixes in the registry.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosscurrent.operators.hot_keys import join_skewed, number_rows
from crosscurrent.schema import ENTITY_KEYS, Keys


def is_candidate_file() -> Column:
    """Return whether ``file_name`` has the form ``*_*.json`` and so could match a prefix."""
    return F.col("file_name").endswith(".json") & F.col("file_name").contains("_")


def match_files_to_series(
    files: DataFrame, registry: DataFrame, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Return one row per ``file_name`` and matching series, with the series' longest matching ``prefix``.

    The registry grows with the archive, and a ``startswith`` join would compare every name with every
    prefix. Instead, each name is truncated to the few distinct prefix lengths and equi-joined.
    A single short prefix gives most names the same join key, so the join is salted.
    """
    prefix_lengths = registry.agg(F.collect_set(F.length("prefix"))).scalar()
    max_prefix_length = (
        F.length("file_name") - F.length(F.substring_index("file_name", "_", -1)) - 1
    )
    prefix = F.substr("file_name", F.lit(1), "length").alias("prefix")
    candidate_prefixes = (
        files.filter(is_candidate_file())
        .select(
            "file_name",
            max_prefix_length.alias("room"),
            prefix_lengths.alias("lengths"),
        )
        .select("file_name", "room", F.explode("lengths").alias("length"))
        .filter(F.col("length") <= F.col("room"))
        .select("file_name", prefix)
    )
    matches = join_skewed(candidate_prefixes, registry, ["prefix"]).groupBy(
        "file_name", *by, "metric"
    )
    return matches.agg(F.max(F.length("prefix")).alias("length")).select(
        "file_name", *by, "metric", prefix
    )


def assign_files(
    files: DataFrame, registry: DataFrame, by: Keys = ENTITY_KEYS
) -> DataFrame:
    """Return every file with its matching series, their count and its ``read_order`` within each series.

    An unmatched file has one row with ``n_series`` set to 0.
    """
    # Prefixes are unique, so a file matches at most as many series as its name has characters.
    series_files = match_files_to_series(files, registry, by).withColumn(
        "n_series", F.count("*").over(Window.partitionBy("file_name"))
    )
    numbered = number_rows(series_files, [*by, "metric"], ["file_name"])
    return (
        files.select("file_name")
        .join(numbered, "file_name", "left")
        .select(
            "file_name",
            *by,
            "metric",
            "prefix",
            F.col("row_no").alias("read_order"),
            "n_series"
        )
        .fillna({"n_series": 0})
    )
