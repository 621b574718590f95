"""Build requests and run ingestion jobs, replaying responses from ``api_replies`` instead of calling the API."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.operators import requests
from crosscurrent.plans import gate, ingest
from crosscurrent.plans.backfill import backfill
from crosscurrent.plans.refresh import refresh
from crosscurrent.sources.api import ReplySource, recorded
from crosscurrent.sources.archive import Archive
from crosscurrent.sources.inputs import load
from crosscurrent.sources.scratch import new_scratch_path
from crosscurrent.sources.tables import publish

# Default run date: the day the responses were recorded.
RUN_DAY = date(2026, 7, 1)


def _load_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.all_requests(
        load(spark, folder, "series_list"), load(spark, folder, "search_keywords")
    )


def _prepare_recorded_run(
    spark: SparkSession, folder: str, output: str
) -> tuple[DataFrame, ReplySource, Archive]:
    archive = Archive(
        spark, f"{output}/archive", packed=load(spark, folder, "raw_files")
    )
    return (
        _load_requests(spark, folder),
        recorded(load(spark, folder, "api_replies")),
        archive,
    )


def request_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Split each date range into requests within the API's record limit; write invalid rows to a separate table."""
    series_list = load(spark, folder, "series_list")
    publish(
        requests.invalid_series(series_list),
        f"{new_scratch_path(spark, 'windows')}/unusable_series",
    )
    return requests.request_windows(series_list)


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's final outcome under the retry policy, with an excerpt of any non-JSON response."""
    outcomes = requests.resolve_outcomes(
        _load_requests(spark, folder), load(spark, folder, "api_replies")
    )
    return outcomes.select("dataset", "outcome", "attempts", "status", "excerpt")


def ingest_raw_archive(
    spark: SparkSession, folder: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Run the daily ingestion on top of the existing archive and list the resulting archive files."""
    output = new_scratch_path(spark, "ingest")
    return ingest.ingest(*_prepare_recorded_run(spark, folder, output), run_day, output)


def ingest_resume_after_stop(
    spark: SparkSession, folder: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Resume an interrupted run from the archive and report the state of every dataset."""
    output = new_scratch_path(spark, "resume")
    return ingest.resume(*_prepare_recorded_run(spark, folder, output), run_day, output)


def refresh_end_to_end(
    spark: SparkSession, folder: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Run the pipeline from ingestion to published analyses and charts, and return each entity's yearly report."""
    output = new_scratch_path(spark, "refresh")
    return refresh(
        *_prepare_recorded_run(spark, folder, output),
        load(spark, folder, "metric_registry"),
        run_day,
        output,
    )


def live_api_backfill(
    spark: SparkSession, folder: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Backfill every series from recorded responses. A missing follow-up response leaves its series incomplete."""
    output = new_scratch_path(spark, "backfill")
    source = recorded(load(spark, folder, "api_replies"))
    archive = Archive(spark, f"{output}/archive")
    return backfill(
        load(spark, folder, "series_list"),
        source,
        archive,
        run_day,
        output,
        in_windows=False,
    )


def strict_run_gate(
    spark: SparkSession, folder: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Run ingestion, publish figures only if nothing failed, and report which entities block the run."""
    output = new_scratch_path(spark, "strict")
    registry = load(spark, folder, "metric_registry")
    return gate.run_strict_pipeline(
        *_prepare_recorded_run(spark, folder, output), registry, run_day, output
    )
