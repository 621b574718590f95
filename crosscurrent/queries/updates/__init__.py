"""Reshape, validate and update the stored tables. Updates run on a copy and leave the input unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscurrent.operators import quality, reshape
from crosscurrent.operators.cleaning import valid_records
from crosscurrent.schema import CHANNELS, DEFAULT_CHANNEL_PAIR, channel_metric_names
from crosscurrent.sources.inputs import load
from crosscurrent.sources.scratch import new_scratch_path
from crosscurrent.sources.tables import (
    BY_PERIOD_YEAR,
    BY_YEAR,
    Table,
    by_entity,
    figure_partitioning,
    publish,
)

# Example user script that references the two tables by name only.
FIGURE_SUMMARY_SCRIPT = """
SELECT 'observations_long' AS table_name, entity_id, metric,
       count(*) AS n_figures, sum(value) AS total, min(period) AS first_month, max(period) AS last_month
FROM observations_long
GROUP BY entity_id, metric;

SELECT 'payments' AS table_name, entity_id, metric,
       count(*) AS n_figures, sum(value) AS total, min(period) AS first_month, max(period) AS last_month
FROM payments UNPIVOT (value FOR metric IN (cheque_volume, cheque_value, mobile_volume, mobile_value))
GROUP BY entity_id, metric;
"""


def _create_working_copy(
    spark: SparkSession, folder: str, name: str, output: str
) -> Table:
    return Table(spark, f"{output}/{name}", by_entity(within=BY_PERIOD_YEAR)).replace(
        load(spark, folder, name)
    )


def combine_long_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Union the figures from the long table, wide table and valid records, and report conflicting values."""
    return reshape.union_sources(
        {
            "long": load(spark, folder, "observations_long"),
            "wide": reshape.to_long(
                load(spark, folder, "payments"), DEFAULT_CHANNEL_PAIR.metrics
            ),
            "records": valid_records(load(spark, folder, "raw_records")),
        }
    )


def pivot_long_to_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a wide table with the volume and value of every channel, and read it back."""
    long_df = load(spark, folder, "observations_long")
    wide_df = reshape.to_wide(long_df, channel_metric_names(CHANNELS))
    return publish(
        wide_df,
        f"{new_scratch_path(spark, 'pivot')}/payments",
        figure_partitioning(long_df.count()),
    )


def coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each entity's period coverage and reporting lag."""
    return quality.coverage(load(spark, folder, "payments"))


def gap_refetch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the requests needed to backfill each series' missing months and bring it up to date."""
    return quality.gap_windows(load(spark, folder, "observations_long"))


def value_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that parse but are outliers relative to neighbouring periods, such as decimal point errors."""
    return quality.spikes(load(spark, folder, "observations_long"))
