"""Ingestion job: send the day's requests and archive each response by dataset and run date.

Failed requests are written to the ``failed_requests`` table. They produce no file and do not block other requests.
"""

import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.functions.file_names import day_suffix, file_name_for
from crosscurrent.operators.envelopes import read_envelopes
from crosscurrent.operators.hot_keys import broadcast_if_small
from crosscurrent.operators.requests import resolve_outcomes
from crosscurrent.sources.api import ReplySource
from crosscurrent.sources.archive import Archive, serialize_envelope, common_file_names
from crosscurrent.sources.scratch import checkpoint, temporary_folder
from crosscurrent.sources.tables import Table, publish


def ingest(
    requests: DataFrame,
    source: ReplySource,
    archive: Archive,
    run_day: date,
    output: str,
    wave_size: int | None = None,
) -> DataFrame:
    """Send all requests and archive the responses. A same-day rerun overwrites only that day's files.

    Returns one row per file in the resulting archive, with ``action`` set to added, replaced or kept.
    """
    existing_files = archive.files()
    outcomes = fetch_into_archive(
        requests, source, archive, run_day, wave_size=wave_size
    )
    publish_failures(outcomes, output)
    fetched_files = written_files(outcomes, "attempts")
    replaced_files = common_file_names(existing_files, fetched_files).withColumn(
        "action", F.lit("replaced")
    )
    unchanged_files = existing_files.join(
        replaced_files, "file_name", "left_anti"
    ).withColumn("action", F.lit("kept"))
    return (
        fetched_files.join(replaced_files, "file_name", "left")
        .fillna({"action": "added"})
        .unionByName(unchanged_files, allowMissingColumns=True)
        .select("file_name", "action", "attempts", "content")
    )


def resume(
    requests: DataFrame,
    source: ReplySource,
    archive: Archive,
    run_day: date,
    output: str,
    wave_size: int | None = None,
) -> DataFrame:
    """Resume an interrupted run, sending only requests whose file for ``run_day`` is missing or unreadable.

    Returns one row per request with its ``state`` (done, fetched or failed) and whether it ``repaired`` a file.
    """
    run_day_files = archive.files(day_suffix(run_day))
    file_status = read_envelopes(
        run_day_files,
        lambda *_: [{"done": True}],
        "done boolean",
        unreadable={"done": False},
    )
    # Checkpoint before fetching, because the underlying archive files are about to change.
    plan = checkpoint(
        requests.withColumn("file_name", file_name_for(run_day)).join(
            file_status, "file_name", "left"
        )
    )
    is_done = F.col("done").eqNullSafe(True)
    outcomes = fetch_into_archive(
        plan.filter(~is_done).select(requests.columns),
        source,
        archive,
        run_day,
        wave_size,
    )
    publish_failures(outcomes, output)
    is_fetched = F.col("outcome").eqNullSafe("ok")
    return plan.join(outcomes, "dataset", "left").select(
        "dataset",
        F.when(is_done, "done")
        .when(is_fetched, "fetched")
        .otherwise("failed")
        .alias("state"),
        F.zeroifnull("attempts").alias("attempts"),
        (is_fetched & F.col("done").isNotNull()).alias("repaired"),
    )


def fetch_into_archive(
    requests: DataFrame,
    source: ReplySource,
    archive: Archive,
    run_day: date,
    wave_size: int | None = None,
    request_log: Table | None = None,
    rename: Callable[[DataFrame], DataFrame] = lambda envelopes: envelopes,
) -> DataFrame:
    """Send requests, archive successful responses and return each request's outcome and file ``content``.

    If ``wave_size`` is set, requests are sent and archived in batches of about that size, so an
    interruption loses at most one batch. Each batch is appended to ``request_log``, and requests
    already logged are skipped. ``rename`` may change each envelope's ``file_name`` before it is written.
    """
    envelope = serialize_envelope(
        F.lit(run_day.isoformat()), F.col("params"), F.col("body")
    )
    file_columns = {
        "file_name": file_name_for(run_day),
        "content": F.when(F.col("outcome") == "ok", envelope),
    }

    def fetch_batch(batch: DataFrame) -> DataFrame:
        replies = source(batch)
        if wave_size:
            replies = replies.join(
                broadcast_if_small(batch.select("dataset")), "dataset", "left_semi"
            )
        return archive.writing(
            rename(
                resolve_outcomes(batch, replies).withColumns(file_columns).drop("body")
            )
        )

    if not request_log and not wave_size:
        return checkpoint(fetch_batch(requests))
    if request_log and request_log.exists():
        requests = requests.join(request_log.read(), "dataset", "left_anti")
    with temporary_folder(requests.sparkSession) as temp_dir:
        log_table = request_log or Table(requests.sparkSession, temp_dir)
        for batch in _split_into_batches(requests, wave_size):
            log_table.append(fetch_batch(batch), load=f"wave-{log_table.version()}")
        return log_table.read() if request_log else checkpoint(log_table.read())


def _split_into_batches(requests: DataFrame, batch_size: int | None) -> list[DataFrame]:
    if batch_size is None:
        return [requests]
    requests = checkpoint(requests)
    num_batches = max(1, math.ceil(requests.count() / batch_size))
    return [
        requests.filter(F.pmod(F.xxhash64("dataset"), F.lit(num_batches)) == i)
        for i in range(num_batches)
    ]


def written_files(outcomes: DataFrame, *columns: str) -> DataFrame:
    """Return the files written by successful requests without rereading them from storage."""
    return outcomes.filter(F.col("outcome") == "ok").select(
        "file_name", "content", *columns
    )


def publish_failures(outcomes: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``failed_requests`` table under ``output``."""
    return publish(
        outcomes.filter(F.col("outcome") != "ok").drop("file_name", "content"),
        f"{output}/failed_requests",
    )
