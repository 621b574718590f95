"""Strict pipeline: ingest, then rebuild the tables only if all requests succeed and the archive passes validation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.operators.ownership import match_files_to_series
from crosscurrent.plans import clean, ingest
from crosscurrent.plans.parallel import run_in_parallel
from crosscurrent.sources.api import ReplySource
from crosscurrent.sources.archive import Archive
from crosscurrent.sources.tables import publish


def _compute_verdicts(
    outcomes: DataFrame, issues: DataFrame, registry: DataFrame
) -> DataFrame:
    file_entities = (
        match_files_to_series(outcomes, registry)
        .select("file_name", "entity_id")
        .distinct()
    )
    failed_dataset = F.when(F.col("outcome") != "ok", F.col("dataset")).alias("failed")
    events = (
        outcomes.join(file_entities, "file_name", "left")
        .select("entity_id", "dataset", failed_dataset)
        .unionByName(issues.select("entity_id", "issue"), allowMissingColumns=True)
        .unionByName(registry.select("entity_id"), allowMissingColumns=True)
    )
    counts = events.groupBy("entity_id").agg(
        F.count("dataset").alias("n_requests"),
        F.count("failed").alias("n_failed"),
        F.min("failed").alias("first_failed"),
        F.count("issue").alias("n_issues"),
    )
    verdict = (
        F.when(F.col("n_failed") > 0, "fetch_failed")
        .when(F.col("n_issues") > 0, "broken")
        .otherwise("ready")
    )
    return counts.withColumn("verdict", verdict)


def run_strict_pipeline(
    requests: DataFrame,
    source: ReplySource,
    archive: Archive,
    registry: DataFrame,
    run_date: date,
    output: str,
    batch_size: int | None = None,
) -> DataFrame:
    """Run the pipeline, then publish and return ``run_report`` with each entity's ``verdict`` and a ``run_passed`` flag.

    The verdict is ``fetch_failed``, ``broken`` or ``ready``. Requests that match no entity are reported under a null ID.
    Successful responses are always archived, and ``failed_requests`` and ``structural_issues`` are always published.
    """
    outcomes = ingest.fetch_into_archive(
        requests, source, archive, run_date, batch_size
    )
    files = archive.files()
    failures, issues = run_in_parallel(
        requests.sparkSession,
        lambda: ingest.publish_failures(outcomes, output),
        lambda: clean.validate(files, registry, output),
    )
    if passed := failures.isEmpty() and issues.isEmpty():
        clean.rebuild(files, registry, output, strict=True)
    report = _compute_verdicts(outcomes, issues, registry).withColumn(
        "run_passed", F.lit(passed)
    )
    return publish(report, f"{output}/run_report")
