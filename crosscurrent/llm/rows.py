"""Sanitise and deduplicate input rows for the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitise_text(column: str = "text") -> Column:
    """Cast the column to UTF-8 that Python can decode. Null becomes an empty string and invalid bytes become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def deduplicate_by_key(df: DataFrame, key_col: str, content_col: str) -> DataFrame:
    """Drop rows with null keys and keep one row per key, choosing the smallest ``content_col`` (nulls last).

    Keys are usually unique, so check the key column for duplicates first to avoid shuffling the content.
    """
    keyed_df = df.filter(F.col(key_col).isNotNull())
    if (
        keyed_df.select(key_col)
        .groupBy(key_col)
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return keyed_df
    sort_key = F.struct(F.col(content_col).isNull(), content_col)
    return (
        keyed_df.groupBy(key_col)
        .agg(F.min_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def prepare_documents(df: DataFrame) -> DataFrame:
    """Return one row per document with its ``doc_id`` and sanitised, non-null ``text``."""
    return deduplicate_by_key(df, "doc_id", "text").select(
        F.col("doc_id").cast("long"), sanitise_text().alias("text")
    )
