"""Tests for ingest, resume, backfill and refresh on real directories, with synthetic responses, keys and corrupt files."""

import json
from datetime import date, timedelta

import pytest
from pyspark import TaskContext

from crosscurrent.operators.requests import search_requests
from crosscurrent.plans import ingest
from crosscurrent.plans.analysis import ANALYSES
from crosscurrent.plans.backfill import backfill
from crosscurrent.plans.refresh import refresh
from crosscurrent.schema import SCHEMAS
from crosscurrent.sources.api import LiveApi
from crosscurrent.sources.archive import Archive
from crosscurrent.sources.tables import Table
from tests.awkward import METRICS, make_envelope, make_observations
from tests.support import read_published, rows, table

RUN_DATE = date(2026, 7, 1)


class FakeSource:
    """Fake API source that responds for the datasets in ``bodies``, fails all others and records each request."""

    def __init__(self, bodies):
        self.bodies, self.asked = bodies, []

    def __call__(self, requests_df):
        names = [name for (name,) in rows(requests_df, "dataset")]
        self.asked += names
        responses = [
            (name, 1, "2026-07-01", 200, 1, self.bodies[name])
            for name in names
            if name in self.bodies
        ]
        return table(requests_df.sparkSession, "api_replies", responses)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "raw ก"


@pytest.fixture
def archive(spark, folder):
    return Archive(spark, str(folder))


def build_search_requests(spark, names):
    return search_requests(
        table(spark, "search_keywords", [(name, "ก") for name in names])
    )


def test_ingest_archives_successes_and_logs_failures(spark, archive, folder, tmp_path):
    source = FakeSource({"good": '{"z": "\\u0e02", "a": 1.10}', "html": "<html>"})
    ingest.ingest(
        build_search_requests(spark, [*source.bodies, "down"]),
        source,
        archive,
        RUN_DATE,
        str(tmp_path),
    )
    (file,) = folder.iterdir()
    text = file.read_text(encoding="utf-8")
    assert (
        file.name == "good_2026-07-01.json"
        and '{"z": "ข", "a": 1.10}' in text
        and "ก" in text
    )
    assert json.loads(text) == {
        "fetched_at": "2026-07-01",
        "params": {"keyword": "ก"},
        "data": {"z": "ข", "a": 1.1},
    }
    failures = rows(
        read_published(spark, tmp_path / "failed_requests"), "dataset", "outcome"
    )
    assert failures == [("down", "exhausted"), ("html", "not_json")]


def test_rerun_overwrites_only_its_run_date(spark, archive, tmp_path):
    for day, body, action in (
        (RUN_DATE - timedelta(1), "1", "added"),
        (RUN_DATE, "[2, 2, 2]", "added"),
        (RUN_DATE, "3", "replaced"),
    ):
        result_df = ingest.ingest(
            build_search_requests(spark, "a"),
            FakeSource({"a": body}),
            archive,
            day,
            str(tmp_path),
        )
        assert rows(result_df, "file_name", "action")[-1] == (f"a_{day}.json", action)
    assert rows(result_df, "file_name", "action") == [
        ("a_2026-06-30.json", "kept"),
        ("a_2026-07-01.json", "replaced"),
    ]
    assert rows(result_df, "file_name", "content") == rows(archive.files())
    assert [json.loads(content)["data"] for _, content in rows(archive.files())] == [
        1,
        3,
    ]


def test_unsafe_dataset_names_round_trip_without_path_traversal(
    spark, archive, folder, tmp_path
):
    names = [
        "../up",
        "a/b:c",
        "_hidden",
        ".dot",
        "100%2F+ ก",
        "",
        "back\\slash",
        "[*]{a,b}?#",
        "line\nbreak\0",
    ]
    names += ["ก" * 80, "ก" * 80 + '+ "/', "%%"]
    ingest.ingest(
        build_search_requests(spark, names),
        FakeSource(dict.fromkeys(names, "{}")),
        archive,
        RUN_DATE,
        str(tmp_path),
    )
    assert rows(archive.files(), "file_name") == sorted(
        (f"{name}_2026-07-01.json",) for name in names
    )
    assert [file.is_file() for file in folder.iterdir()] == [True] * len(names)


def test_ingest_and_resume_handle_names_over_file_name_limit(spark, archive, tmp_path):
    requests_df = build_search_requests(spark, ["ก" * 80])
    source = FakeSource({"ก" * 80: "[1]"})
    written_df = ingest.ingest(requests_df, source, archive, RUN_DATE, str(tmp_path))
    assert rows(written_df, "file_name", "content") == rows(archive.files())
    assert rows(
        ingest.resume(requests_df, source, archive, RUN_DATE, str(tmp_path)), "state"
    ) == [("done",)]


def test_echoed_api_key_is_redacted_from_files_logs_and_excerpts(
    spark, archive, folder
):
    def echo_transport(url, headers, timeout):
        body = json.dumps(headers)
        return (
            200,
            {"whole": body, "escaped": body.replace("/", "\\/"), "cut": body[:29]}[
                url.rpartition("=")[2]
            ],
        )

    source = LiveApi("https://statistics.invalid", "made-up/key", 1, echo_transport)
    keywords_df = table(
        spark, "search_keywords", [(name, name) for name in ("whole", "escaped", "cut")]
    )
    log_df = ingest.fetch_into_archive(
        search_requests(keywords_df), source, archive, RUN_DATE
    )
    outputs = [
        *(file.read_text() for file in folder.iterdir()),
        *map(str, log_df.collect()),
    ]
    assert len(outputs) == 5 and all(
        "[key]" in text and "made-up" not in text for text in outputs
    )


def test_archive_write_is_idempotent_on_task_retry(spark, archive, folder):
    def fail_first_attempt(batches):
        written_batches = list(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError
        return iter(written_batches)

    files = [(f"d{i}_2026-07-01.json", make_envelope(i)) for i in range(10)]
    assert (
        rows(
            archive.writing(table(spark, "raw_files", files)).mapInArrow(
                fail_first_attempt, SCHEMAS["raw_files"]
            )
        )
        == files
    )
    assert rows(archive.files()) == files and len(list(folder.iterdir())) == 10


def test_resume_fetches_only_missing_or_corrupt_files(spark, archive, folder, tmp_path):
    folder.mkdir()
    valid_content = make_envelope([]).encode()
    for name, content in {
        "done": valid_content,
        "cut": valid_content[:9],
        "empty": b"",
        "latin": b'{"data":"\xe9"}',
    }.items():
        (folder / f"{name}_2026-07-01.json").write_bytes(content)
    (folder / "stale_2026-06-30.json").write_bytes(valid_content)
    input_files = archive.files("_2026-07-01.json").inputFiles()
    assert input_files and all(
        name.endswith("_2026-07-01.json") for name in input_files
    )
    names = ["cut", "done", "empty", "latin", "stale"]
    requests_df = build_search_requests(spark, [*names, "down"])
    first_source = FakeSource(dict.fromkeys(names, "{}"))
    second_source = FakeSource({})

    assert rows(
        ingest.resume(requests_df, first_source, archive, RUN_DATE, str(tmp_path))
    ) == [
        ("cut", "fetched", 1, True),
        ("done", "done", 0, False),
        ("down", "failed", 3, False),
        ("empty", "fetched", 1, True),
        ("latin", "fetched", 1, True),
        ("stale", "fetched", 1, False),
    ]
    ingest.resume(requests_df, second_source, archive, RUN_DATE, str(tmp_path))
    assert "done" not in first_source.asked and second_source.asked == ["down"]


def test_interrupted_ingest_preserves_completed_request_batches(
    spark, archive, tmp_path
):
    names = [f"d{i:02}" for i in range(12)]
    source = FakeSource(dict.fromkeys(names, "{}"))

    def fail_after_first_batch(requests_df):
        if source.asked:
            raise InterruptedError
        return source(requests_df)

    with pytest.raises(InterruptedError):
        ingest.ingest(
            build_search_requests(spark, names),
            fail_after_first_batch,
            archive,
            RUN_DATE,
            str(tmp_path),
            wave_size=6,
        )
    assert 0 < archive.files().count() < 12
    ingest.resume(
        build_search_requests(spark, names), source, archive, RUN_DATE, str(tmp_path)
    )
    assert sorted(source.asked) == names
