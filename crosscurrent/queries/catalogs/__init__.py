"""Query the archived category trees to keep the manually maintained request lists in sync with the publisher."""

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.operators import catalogs
from crosscurrent.sources.inputs import load


def catalog_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's current categories with their paths and depths."""
    return catalogs.current_categories(load(spark, folder, "catalog_responses"))


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect categories added, removed, renamed or moved between consecutive fetches."""
    return catalogs.detect_category_changes(load(spark, folder, "catalog_responses"))


def keyword_catalog_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match search keywords against current category titles to identify unmatched or overly broad keywords."""
    return catalogs.keyword_matches(
        load(spark, folder, "search_keywords"), catalog_categories(spark, folder)
    )
