"""Inspect the raw archive and convert it to tables."""

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.functions.payloads import Layout
from crosscurrent.operators import extraction, ownership, responses
from crosscurrent.plans.compaction import compact
from crosscurrent.sources.inputs import load
from crosscurrent.sources.scratch import new_scratch_path

# The record paths, period fields and value fields that the API is known to use.
KNOWN_LAYOUT = Layout(
    (
        "result.series[0].observations",
        "result.series[0].rows",
        "result.sheet.rows",
        "result.pages[0][0].table",
        "result.rows",
    ),
    ("period_start", "PERIOD", "ref_period", "date"),
    ("value", "Obs_Value", "obs_value", "amount"),
)


def _load_files(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "raw_files")


def _load_files_and_registry(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return _load_files(spark, folder), load(spark, folder, "metric_registry")


def series_file_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Map each file to its series, identifying files that match no series or multiple series."""
    return ownership.assign_files(*_load_files_and_registry(spark, folder))


def locate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON record path and record count for each file."""
    return extraction.scan_files(_load_files(spark, folder)).select(
        "file_name", "outcome", "record_path", "n_records"
    )


def detect_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each series' field names and report the data a load would drop because of renamed fields."""
    return extraction.detect_field_drift(*_load_files_and_registry(spark, folder))


def flatten_all_series(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the observations of every series in each response. A regular load reads only the first series."""
    return responses.flatten_known_path(_load_files(spark, folder))


def truncated_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Find responses truncated by the API and the date ranges still to be fetched."""
    return responses.find_truncated_responses(_load_files(spark, folder))


def unit_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each series is published in the unit that the analyses expect."""
    return responses.check_units(
        *_load_files_and_registry(spark, folder), load(spark, folder, "metric_units")
    )


def search_series_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """List the series codes returned by keyword searches and flag those already being fetched."""
    return responses.search_candidates(
        _load_files(spark, folder), load(spark, folder, "series_list")
    )


def payload_path_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the observed response schema by counting occurrences of each JSON path and type."""
    return responses.profile_json_paths(_load_files(spark, folder))


def archive_unchanged_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Flag responses that are unchanged since the previous fetch and can be moved to cold storage."""
    return responses.flag_unchanged_fetches(_load_files(spark, folder))


def archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the archive into a typed table partitioned by fetch date, and read it back."""
    return compact(
        _load_files(spark, folder), new_scratch_path(spark, "compact")
    ).read()
