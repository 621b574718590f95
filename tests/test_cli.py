"""End-to-end CLI tests that chain commands through their output files and tables. The URL is fake."""

import json
from datetime import datetime

import pytest

from crosscurrent.cli import API_KEY_ENV_VAR, main
from crosscurrent.sources.tables import Table
from tests import awkward
from tests.support import read_published, rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
    )


def test_pipeline_from_csv_config_to_published_results(spark, run, tmp_path, capsys):
    series = [f"{metric},S,2014-01-01,2014-12-31" for metric in awkward.METRICS]
    (tmp_path / "series.csv").write_text(
        "\n".join(["dataset,series_code,start_period,end_period", *series])
    )
    registry = [f"{metric},{metric},1" for metric in awkward.METRICS]
    (tmp_path / "registry.csv").write_text(
        "\n".join(["metric,prefix,entity_id", *registry])
    )
    body = json.dumps(awkward.make_observations(range(12), lambda t: 2))
    now = datetime(2026, 7, 1)
    responses = [(metric, 1, now, 200, 1, body) for metric in awkward.METRICS]
    awkward.write_table(tmp_path / "replies.parquet", "api_replies", responses)
    record = (1, "cheque_volume", "new.json", now.date(), 0, "2015-01", "6", now)
    awkward.write_table(tmp_path / "new" / "records.parquet", "raw_records", [record])

    run(
        "ingest --series @series.csv --replies @replies.parquet --archive @raw --output @out --day 2026-07-01"
    )
    run("stream long --landing @raw --with-registry @registry.csv --output @streamed")
    run("compact --archive @raw --output @cold")
    run(
        "clean --archive @newer --packed @cold/responses --registry @registry.csv --output @out --on-issue stop"
    )
    run(
        "merge-long --long @out/observations_long --records @new --output @out --revise"
    )
    run("merge-wide --wide @out/payments --records @new --output @out")
    run("totals --long @out/observations_long --records @new --output @out")
    run("analyse --wide @out/payments --output @out")
    run("charts --wide @out/payments --output @out")
    run("stream load-audit --landing @new --output @live")

    assert rows(
        read_published(spark, tmp_path / "out/annual_growth"), "yr", "cheque_yoy_pct"
    ) == [(2014, None), (2015, -75)]
    assert rows(read_published(spark, tmp_path / "out/chart_average_ticket")) == [
        (1, 2014, 1e6, 1e6)
    ]
    assert read_published(spark, tmp_path / "out/annual_totals").count() == 5
    assert rows(read_published(spark, tmp_path / "live/daily_audit"), "n_records") == [
        (1,)
    ]
    assert read_published(spark, tmp_path / "streamed/observations_long").count() == 48
    assert "cheque_avg_baht" in capsys.readouterr().out


def test_query_command_saves_result(spark, run, awkward_folder, tmp_path):
    run(f"query coverage_summary --data {awkward_folder} --save @coverage")
    assert read_published(spark, tmp_path / "coverage").count() > 20


def test_live_ingest_requires_api_key(run, tmp_path, monkeypatch, capsys):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        run(
            "ingest --series @series.csv --base-url https://statistics.invalid --archive @raw --output @out"
        )
    assert API_KEY_ENV_VAR in capsys.readouterr().err and not list(tmp_path.iterdir())


def test_missing_archive_fails_without_writing_tables(run, awkward_folder, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(
            f"clean --archive @nowhere --registry {awkward_folder}/metric_registry.parquet --output @out"
        )
    assert not list(tmp_path.iterdir())


def test_strict_run_fails_on_auth_error_and_leaves_tables_unchanged(
    spark, run, tmp_path
):
    (tmp_path / "series.csv").write_text(
        "dataset,series_code,start_period,end_period\na,S,2014-01-01,2014-12-31"
    )
    (tmp_path / "registry.csv").write_text("prefix,entity_id,metric\na,1,cheque_value")
    body = json.dumps(awkward.make_observations(range(3), lambda t: 2))
    for name, status in (("served", 200), ("refused", 401)):
        responses = [
            (dataset, 1, datetime(2026, 7, 1), status, 1, body)
            for dataset in ("a", "series_catalog")
        ]
        awkward.write_table(tmp_path / f"{name}.parquet", "api_replies", responses)
    options = "--series @series.csv --archive @raw --output @out"

    run(f"strict-run {options} --registry @registry.csv --replies @served.parquet")
    with pytest.raises(SystemExit, match="run_report"):
        run(f"strict-run {options} --registry @registry.csv --replies @refused.parquet")
    with pytest.raises(SystemExit, match="failed_requests"):
        run(f"ingest {options} --replies @refused.parquet --strict")
    wide_table = Table(spark, str(tmp_path / "out/payments"))
    assert (wide_table.version(), wide_table.read().count()) == (1, 3)


def test_custom_layout_is_loaded_and_queried_with_read_only_sql(spark, run, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/a_.json").write_text(
        awkward.make_envelope({"pages": [[{"when": "2020-01", "amount": 5}]]})
    )
    (tmp_path / "registry.csv").write_text("prefix,entity_id,metric\na,1,cheque_value")
    layout_options = (
        "--record-paths rows pages[0] --period-fields when --value-fields amount"
    )
    run(
        f"load-declared --archive @raw --registry @registry.csv --output @out {layout_options}"
    )

    script = tmp_path / "script.sql"
    script.write_text(
        "-- it's the first; of two\nSELECT ';' AS mark; SELECT value FROM observations_long; /* ; */"
    )
    run("sql @script.sql --tables @out --results @results")
    assert [
        rows(read_published(spark, tmp_path / f"results/query_{number}"))
        for number in (1, 2)
    ] == [[(";",)], [(5,)]]
    for statement in (
        "DROP VIEW observations_long",
        "WITH few AS (SELECT 1) INSERT OVERWRITE observations_long SELECT * FROM few",
        "SELECT reflect('java.lang.System', 'gc')",
    ):
        script.write_text(f"SELECT 1; {statement}")
        with pytest.raises(ValueError, match="only queries"):
            run("sql @script.sql --tables @out")
