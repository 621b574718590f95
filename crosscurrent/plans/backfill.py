"""Backfill job: fetch the full date range of every listed series, paginating as needed."""

from datetime import date
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.operators.extraction import scan_files
from crosscurrent.operators.requests import (
    observation_requests,
    request_windows,
    invalid_series,
    valid_series,
)
from crosscurrent.operators.responses import response_spans
from crosscurrent.plans.ingest import (
    fetch_into_archive,
    publish_failures,
    written_files,
)
from crosscurrent.plans.parallel import run_in_parallel
from crosscurrent.sources import api
from crosscurrent.sources.archive import Archive
from crosscurrent.sources.scratch import checkpoint, workspace
from crosscurrent.sources.tables import publish


def _rename_empty_responses(envelopes: DataFrame) -> DataFrame:
    """Suffix empty responses with ``.empty`` so they match no series. A window that predates a series is not an error."""
    empty_flags = scan_files(envelopes).select(
        "file_name", (F.col("outcome") == "none").alias("empty")
    )
    file_name = F.concat("file_name", F.when(F.col("empty"), ".empty").otherwise(""))
    return (
        envelopes.join(empty_flags, "file_name")
        .withColumn("file_name", file_name)
        .drop("empty")
    )


def _build_initial_requests(
    series_list: DataFrame, cap: int, in_windows: bool
) -> DataFrame:
    if in_windows:
        ranges = request_windows(series_list, cap)
        ranges = ranges.withColumnsRenamed(
            {"window_start": "start_period", "window_end": "end_period"}
        )
    else:
        ranges = valid_series(series_list).withColumn("request_name", F.col("dataset"))
    name_cols = [F.col("request_name").alias(name) for name in ("window", "dataset")]
    return ranges.select(
        F.col("dataset").alias("listed_as"),
        *name_cols,
        "series_code",
        "start_period",
        "end_period",
    )


def backfill(
    series_list: DataFrame,
    source: api.ReplySource,
    archive: Archive,
    run_date: date,
    output: str,
    cap: int = api.RECORD_CAP,
    wave_size: int | None = None,
    in_windows: bool = True,
) -> DataFrame:
    """Request every window of every series, then paginate truncated responses until none remain.

    A follow-up request starts at the last period received, inclusive, so no records are lost when a
    response is truncated mid-month. If ``in_windows`` is false, each series starts with one request
    for its full range under its listed name, as in a daily run.

    Returns one row per listed series. Its ``state`` is ``complete``, ``unusable``, or ``incomplete``
    if a request failed or a truncated response made no progress.
    """
    spark = series_list.sparkSession
    pending = _build_initial_requests(series_list, cap, in_windows)
    last_period = F.col("last_period")
    is_truncated = (F.col("n_records") >= cap) & (
        last_period.isNull() | (last_period < F.col("end_period"))
    )
    made_progress = (last_period > F.col("start_period")).eqNullSafe(True)

    with workspace(spark) as materialize:
        step_results = []
        for step in count():
            requests = observation_requests(pending)
            outcomes = fetch_into_archive(
                requests,
                source,
                archive,
                run_date,
                wave_size,
                rename=_rename_empty_responses,
            )
            spans = response_spans(written_files(outcomes)).select(
                "file_name", "n_records", "first_period", last_period
            )
            results = pending.join(outcomes.drop("content"), "dataset").join(
                spans, "file_name", "left"
            )
            step_results.append(materialize(results.withColumn("step", F.lit(step))))
            resumable = step_results[-1].filter(is_truncated & made_progress)
            if resumable.isEmpty():
                break
            follow_up_cols = {
                "dataset": F.concat("window", F.lit(f"_f{step + 1:04}")),
                "start_period": last_period,
            }
            pending = resumable.withColumns(follow_up_cols).select(pending.columns)

        all_results = reduce(DataFrame.unionByName, step_results)
        run_in_parallel(
            spark,
            lambda: publish_failures(
                all_results.select(outcomes.drop("content").columns), output
            ),
            lambda: publish(invalid_series(series_list), f"{output}/unusable_series"),
        )
        is_failed = F.col("outcome") != "ok"
        progress = all_results.groupBy(F.col("listed_as").alias("dataset")).agg(
            F.when(F.bool_or(is_failed | (is_truncated & ~made_progress)), "incomplete")
            .otherwise("complete")
            .alias("state"),
            F.count("*").alias("n_requests"),
            F.count_if(F.col("step") > 0).alias("n_follow_ups"),
            F.count_if(is_failed).alias("n_failed"),
            F.min("first_period").alias("first_period"),
            F.max(last_period).alias("last_period"),
        )
        invalid_defaults = {
            "state": "unusable",
            "n_requests": 0,
            "n_follow_ups": 0,
            "n_failed": 0,
        }
        listed_series = series_list.select("dataset", "series_code")
        return checkpoint(
            listed_series.join(progress, "dataset", "left").fillna(invalid_defaults)
        )
