"""Run streaming jobs until all available input is processed, and return their output tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crosscurrent.sources.inputs import read_input_stream, load, table_path
from crosscurrent.sources.scratch import new_scratch_path
from crosscurrent.sources.tables import Table
from crosscurrent.streaming import alerts, figures, monitors


def _run_stream_to_completion(
    spark: SparkSession,
    folder: str,
    name: str,
    job: Callable[..., StreamingQuery],
    kept: str,
) -> DataFrame:
    output = new_scratch_path(spark, "stream")
    job(
        read_input_stream(spark, table_path(folder, name), name), output=output
    ).awaitTermination()
    return Table(spark, f"{output}/{kept}").read()


def stream_archive_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Update the long table incrementally as envelope files arrive, avoiding a full rebuild."""
    job = partial(
        figures.maintain_long, registry=load(spark, folder, "metric_registry")
    )
    return _run_stream_to_completion(
        spark, folder, "raw_files", job, "observations_long"
    ).drop("pos")


def stream_payments_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the wide table up to date with the publisher's latest figures."""
    return _run_stream_to_completion(
        spark, folder, "raw_records", figures.maintain_wide, "payments"
    ).drop("winners")


def stream_daily_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count received, invalid and late records per fetch date and metric."""
    return _run_stream_to_completion(
        spark, folder, "raw_records", monitors.maintain_load_audit, "daily_audit"
    )


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate API timeouts, errors, retries and latency over ten-minute windows."""
    return _run_stream_to_completion(
        spark, folder, "api_replies", monitors.maintain_fetch_health, "fetch_health"
    )


def stream_first_crossover(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain an alert for each entity whose mobile value has exceeded its cheque value."""
    return _run_stream_to_completion(
        spark, folder, "raw_records", alerts.maintain_crossover_alerts, "alerts"
    )


def stream_annual_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain annual totals and growth per series, updating them when late data arrives."""
    return _run_stream_to_completion(
        spark,
        folder,
        "observations_long",
        figures.maintain_annual_growth,
        "annual_growth",
    )
