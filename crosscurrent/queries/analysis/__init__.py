"""Analyse each entity's transition from cheques to mobile payments."""

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.operators import crossovers, growth, tickets
from crosscurrent.operators.previews import head_and_tail
from crosscurrent.plans.analysis import run_analyses, publish_report, stack_results
from crosscurrent.sources.inputs import load, table_path
from crosscurrent.sources.scratch import new_scratch_path


def _load_payments(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "payments")


def annual_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute annual cheque and mobile volumes and their year-over-year growth."""
    return growth.annual_growth(_load_payments(spark, folder))


def average_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each channel's annual average ticket size (value per transaction) in whole baht."""
    return tickets.average_ticket(_load_payments(spark, folder))


def volume_index(spark: SparkSession, folder: str) -> DataFrame:
    """Rebase cheque and mobile volumes to 100 in the first period where both are present."""
    return growth.volume_index(_load_payments(spark, folder))


def crossover_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first three periods in which mobile value exceeded cheque value."""
    return crossovers.first_months_ahead(_load_payments(spark, folder))


def index_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last rows of each entity's volume index for use in reports."""
    return head_and_tail(volume_index(spark, folder), "period")


def analysis_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four analyses and their previews, and return the results stacked in one DataFrame."""
    # Read without an explicit schema, which would fill missing columns with nulls and hide them from validation.
    wide_df = spark.read.parquet(table_path(folder, "payments"))
    return stack_results(run_analyses(wide_df, new_scratch_path(spark, "analysis")))


def chart_value_crossover(spark: SparkSession, folder: str) -> DataFrame:
    """Publish chart data for both channels' monthly values, with the crossover flagged."""
    return publish_report(
        _load_payments(spark, folder),
        new_scratch_path(spark, "chart"),
        "chart_value_crossover",
    )


def chart_average_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Publish chart data for both channels' average ticket sizes in complete years."""
    return publish_report(
        _load_payments(spark, folder),
        new_scratch_path(spark, "chart"),
        "chart_average_ticket",
    )


def like_for_like_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute annual growth over matching months only, so that partial years don't show a false decline."""
    return growth.like_for_like(_load_payments(spark, folder))


def lead_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive periods by leading channel to distinguish temporary crossovers from lasting ones."""
    return crossovers.lead_spells(_load_payments(spark, folder))


def ticket_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether average ticket size rises every year for cheques while falling for mobile payments."""
    return tickets.divergence(_load_payments(spark, folder))


def unmatched_ticket_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the bias in published average ticket sizes from months with only a value or only a volume."""
    return tickets.unmatched_ticket_bias(_load_payments(spark, folder))


def value_change_split(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each year's change in value into volume and ticket size effects."""
    return tickets.decompose_value_change(_load_payments(spark, folder))


def growth_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate the two volumes to distinguish opposing trends from inversely related annual changes."""
    return growth.volume_correlation(_load_payments(spark, folder))


def long_run_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in each series between its first and last complete years."""
    return growth.long_run_change(load(spark, folder, "observations_long"))


def trailing_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing twelve-month totals and their growth for each month."""
    return growth.trailing_year(load(spark, folder, "observations_long"))
