"""Tests for the cleaning and compaction jobs. The malformed files are synthetic."""

import shutil
from datetime import date
from decimal import Decimal

import pytest
from crosscurrent.operators import auditing, cleaning
from crosscurrent.plans.compaction import compact
from crosscurrent.sources.tables import Table, commit_atomically
from tests.awkward import make_envelope, make_response
from tests.support import read_published, rows, stop_at_commit, table

FETCHES = {
    "cheque_p1_2026-07-01.json": [
        ("2019-10", "1,200.5"),
        ("2019-11", ""),
        ("2019-12", " 1,100 "),
        ("2019-12", "999"),
        ("2019-13", "5"),
    ],
    "cheque_p1_2026-07-02.json": [("2019-10", "1,250"), ("2019-11", "1,150")],
    "cheque_p2_2026-06-30.json": [
        ("2019-12", "777"),
        ("2020-01", 1000),
        ("2020-02", None),
        ("2020-03", "0"),
    ],
}
FILES = {
    name: make_envelope(
        make_response(
            [{"period_start": period, "value": value} for period, value in observations]
        )
    )
    for name, observations in FETCHES.items()
}
VALID_ROWS = [
    (date(2019, 10, 1), Decimal("1200.5")),
    (date(2019, 11, 1), 1150),
    (date(2019, 12, 1), 1100),
    (date(2020, 1, 1), 1000),
    (date(2020, 3, 1), 0),
]


@pytest.fixture
def registry(spark):
    return table(spark, "metric_registry", [("cheque", 1, "cheque_value")])


def test_multi_table_commit_is_atomic_at_any_failure_point(spark, tmp_path):
    tables = [
        Table(spark, f"{tmp_path}/with space/{name}") for name in ("one", "other")
    ]
    staged_v1, staged_v2 = (
        [target.prepare(spark.range(n, n + 1)) for target in tables] for n in (1, 2)
    )
    with stop_at_commit("other"):
        commit_atomically(*staged_v1)
    assert not any(target.exists() for target in tables)
    commit_atomically(*staged_v1)
    for name in ("one", "other"):
        with stop_at_commit(name):
            commit_atomically(*staged_v2)
        assert [rows(target.read()) for target in tables] == [[(1,)]] * 2
    commit_atomically(*staged_v2)
    assert [rows(target.read()) for target in tables] == [[(2,)]] * 2
    # A failure right after the commit leaves a table without its own copy of the commit marker.
    interrupted_path = shutil.copytree(
        tables[1].path, tmp_path / "stopped", ignore=shutil.ignore_patterns("switch-*")
    )
    assert rows(read_published(spark, interrupted_path)) == [(2,)]
    moved_path = (tmp_path / "with space").rename(tmp_path / "moved")
    assert rows(read_published(spark, moved_path / "other")) == [(2,)]


def test_keep_first_and_keep_latest_differ_only_on_revised_values(spark):
    raw_rows = [
        (1, "m", name, name[-15:-5], pos, period, value and str(value), "2026-07-02")
        for name, observations in FETCHES.items()
        for pos, (period, value) in enumerate(observations)
    ]
    records = table(spark, "raw_records", raw_rows).drop("entity_id")
    valid_df = cleaning.valid_records(records)
    assert rows(cleaning.keep_first(valid_df, by=()), "period", "value") == VALID_ROWS
    assert rows(cleaning.keep_latest(valid_df, by=()), "period", "value") == [
        (date(2019, 10, 1), 1250),
        *VALID_ROWS[1:],
    ]
    audit = auditing.load_audit(records, by=())
    assert rows(
        audit, "n_files", "n_records", "n_rejected", "n_duplicates", "n_kept"
    ) == [(3, 11, 3, 3, 5)]


def test_recompaction_overwrites_only_affected_date_partition(spark, tmp_path):
    compact(table(spark, "raw_files", FILES.items()), str(tmp_path))
    new_files = [
        ("new_2026-07-02.json", make_envelope([1.5])),
        ("cut_2026-07-02.json", "{"),
        ("notes.txt", make_envelope([])),
    ]
    responses = compact(table(spark, "raw_files", new_files), str(tmp_path))
    assert (
        responses.partitions() == {"2026-06-30", "2026-07-01", "2026-07-02"}
        and responses.read().count() == 3
    )
    assert rows(responses.read(["2026-07-02"]), "dataset", "body") == [("new", "[1.5]")]
    quarantined = rows(read_published(spark, tmp_path / "quarantined_files"))
    assert quarantined == [
        ("cut_2026-07-02.json", "unreadable"),
        ("notes.txt", "misnamed"),
    ]


def test_stratified_sample_covers_all_strata_regardless_of_row_order(spark):
    # When sampling one record from each of 60 strata, some strata have no candidates after the first pass.
    raw_rows = [
        (1, f"m{n % 60}", "a.json", "2025-01-01", n, "2020-01", "1", "2025-01-01")
        for n in range(1200)
    ]
    sample = rows(
        auditing.stratified_sample(table(spark, "raw_records", raw_rows), size=1)
    )
    reordered_sample = rows(
        auditing.stratified_sample(
            table(spark, "raw_records", raw_rows[::-1] * 2), size=1
        )
    )
    assert (
        sample == reordered_sample
        and len({row[1] for row in sample}) == len(sample) == 60
    )
