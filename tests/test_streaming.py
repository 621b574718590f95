"""Tests that streaming jobs match the batch result despite out-of-order data and mid-batch failures."""

import os
import time
from functools import partial

import pytest

from crosscurrent.operators.cleaning import rejected_records
from crosscurrent.queries import streams
from crosscurrent.schema import DEFAULT_CHANNEL_PAIR
from crosscurrent.sources.archive import read_folder_stream
from crosscurrent.sources.inputs import read_input_stream, load
from crosscurrent.sources.tables import Table
from crosscurrent.streaming import alerts, figures, monitors
from tests import awkward
from tests.expectations import assert_query_result
from tests.support import read_published, stop_at_commit, table

STREAMING_JOBS = {
    streams.stream_archive_to_long: (
        figures.maintain_long,
        "raw_files",
        "observations_long",
    ),
    streams.stream_payments_latest: (figures.maintain_wide, "raw_records", "payments"),
    streams.stream_annual_growth: (
        figures.maintain_annual_growth,
        "observations_long",
        "annual_growth",
    ),
    streams.stream_first_crossover: (
        alerts.maintain_crossover_alerts,
        "raw_records",
        "alerts",
    ),
    streams.stream_daily_load_audit: (
        monitors.maintain_load_audit,
        "raw_records",
        "daily_audit",
    ),
    streams.stream_fetch_health: (
        monitors.maintain_fetch_health,
        "api_replies",
        "fetch_health",
    ),
}


@pytest.mark.parametrize("query", STREAMING_JOBS)
def test_stream_matches_batch_with_out_of_order_data_restart_and_backdated_file(
    spark, awkward_folder, tmp_path, query
):
    job, input_table, output_table = STREAMING_JOBS[query]
    if job is figures.maintain_long:
        job = partial(job, registry=load(spark, awkward_folder, "metric_registry"))
    input_rows = awkward.tables()[input_table]

    def write_batch(batch_id, rows):
        awkward.write_table(
            tmp_path / "landing" / f"{batch_id}.parquet", input_table, rows
        )

    def run_stream():
        job(
            read_input_stream(
                spark, str(tmp_path / "landing"), input_table, files_per_batch=1
            ),
            output=str(tmp_path),
        ).awaitTermination()

    write_batch(0, input_rows[5::2])
    write_batch(1, input_rows[6::2])
    with stop_at_commit(output_table, after=1):
        run_stream()
    write_batch(2, input_rows[:5])
    write_batch(3, [])
    one_year_ago = time.time() - 366 * 86400
    os.utime(tmp_path / "landing" / "2.parquet", (one_year_ago, one_year_ago))
    run_stream()
    assert_query_result(
        query,
        read_published(spark, tmp_path / output_table).drop("pos", "winners").toArrow(),
        awkward_folder,
    )


def test_late_records_update_then_retract_alert(spark, tmp_path):
    def ingest_and_get_alert_months(source, metric, values):
        fetched_at = awkward.month(140)
        rows = [
            (1, metric, source, fetched_at, pos, f"2020-0{pos + 1}", value, None)
            for pos, value in enumerate(values)
        ]
        awkward.write_table(
            tmp_path / "landing" / f"{source}.parquet", "raw_records", rows
        )
        records_df = read_input_stream(spark, str(tmp_path / "landing"), "raw_records")
        alerts.maintain_crossover_alerts(records_df, str(tmp_path)).awaitTermination()
        return [
            alert.crossover_month.month
            for alert in read_published(spark, tmp_path / "alerts").collect()
        ]

    assert ingest_and_get_alert_months("m", "mobile_value", ["5", "5"]) == []
    assert ingest_and_get_alert_months("c3", "cheque_value", ["1", "1"]) == [1]
    assert ingest_and_get_alert_months("c2", "cheque_value", ["9", ""]) == [2]
    assert ingest_and_get_alert_months("c1", "cheque_value", ["", "5"]) == []


def test_replayed_batch_does_not_duplicate_rejected_records(
    spark, awkward_folder, tmp_path
):
    def run_stream():
        records_df = read_input_stream(
            spark, f"{awkward_folder}/raw_records.parquet", "raw_records"
        )
        figures.maintain_wide(records_df, str(tmp_path)).awaitTermination()

    with stop_at_commit("payments"):
        run_stream()
    run_stream()
    rejected_df = rejected_records(load(spark, awkward_folder, "raw_records"))
    expected_df = rejected_df.filter(
        rejected_df.metric.isin(DEFAULT_CHANNEL_PAIR.metrics)
    )
    assert (
        read_published(spark, tmp_path / "rejected_records").count()
        == expected_df.count()
        > 0
    )


def test_unchanged_refetch_does_not_create_table_version(spark, tmp_path):
    registry_df = table(spark, "metric_registry", [("a", 1, "cheque_value")])
    observations_table = Table(spark, str(tmp_path / "observations_long"))
    (tmp_path / "raw").mkdir()
    for day, n_months, n_versions in ((1, 2, 1), (2, 2, 1), (3, 3, 2)):
        content = awkward.make_envelope(awkward.make_observations(range(n_months)))
        (tmp_path / "raw" / f"a_2025-01-0{day}.json").write_text(content)
        if day == 3:
            os.utime(tmp_path / "raw" / "a_2025-01-03.json", (0, 0))
        figures.maintain_long(
            read_folder_stream(spark, str(tmp_path / "raw")), registry_df, str(tmp_path)
        ).awaitTermination()
        assert (observations_table.read().count(), observations_table.version()) == (
            n_months,
            n_versions,
        )
