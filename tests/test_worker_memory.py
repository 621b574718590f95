"""Tests that Python worker memory stays bounded regardless of batch size. All input files are synthetic."""

import json
import tracemalloc
from contextlib import contextmanager
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crosscurrent.functions.json_text import is_json
from crosscurrent.functions.slices import slice_batches
from crosscurrent.operators.extraction import scan_cells
from crosscurrent.sources.archive import Archive, read_folder
from crosscurrent.sources.inputs import read_input_stream
from crosscurrent.streaming.figures import maintain_long
from tests.support import configured, read_published, rows, table

MIB = 1 << 20


@pytest.fixture
def task_functions(spark, monkeypatch):
    """Capture the functions passed to ``mapInArrow`` so tests can call them in-process as a worker would."""
    df_class = type(spark.range(0))
    captured_funcs = []
    map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(self, func, schema):
        captured_funcs.append(func)
        return map_in_arrow(self, func, schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return captured_funcs


@pytest.fixture
def batch_sizes(spark, monkeypatch, tmp_path):
    """Reset Spark's Arrow batch byte limit and return a function listing the byte size of each batch sent to a worker."""
    df_class = type(spark.range(0))
    log_path = tmp_path / "batch_sizes"
    map_in_arrow = df_class.mapInArrow

    def log_batch_size(batch):
        with log_path.open("a") as log_file:
            log_file.write(f"{batch.nbytes}\n")
        return batch

    def spy_map_in_arrow(self, func, schema):
        return map_in_arrow(
            self, lambda batches: func(map(log_batch_size, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    return lambda: list(map(int, log_path.read_text().split()))


def write_raw_files(path, padding_sizes: list[int]) -> str:
    """Write a single-split Parquet file with one envelope per padding size, each with an observation for a distinct day."""
    days = [date(2020, 1, 1) + timedelta(n) for n in range(len(padding_sizes))]
    records = [
        {"period": str(days[n]), "value": n, "note": "x" * size}
        for n, size in enumerate(padding_sizes)
    ]
    names = [f"a_{n:03}.json" for n in range(len(records))]
    texts = [json.dumps({"data": [record]}) for record in records]
    pq.write_table(pa.table({"file_name": names, "content": texts}), path)
    return str(path)


@contextmanager
def holding_at_most(n_bytes: int):
    tracemalloc.start()
    try:
        yield
        assert tracemalloc.get_traced_memory()[1] <= n_bytes
    finally:
        tracemalloc.stop()


def test_slice_batches_preserves_rows_and_order():
    texts = ["x" * 3 * MIB, None, "", "ก" * (MIB // 4), "y" * (MIB // 2), None]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})] * 2, "text")
    ]
    assert slices == [texts[:1], texts[1:4], texts[4:]] * 2


def test_archive_writes_large_batch_with_bounded_memory(
    spark, tmp_path, task_functions
):
    Archive(spark, str(tmp_path)).writing(table(spark, "raw_files", []))
    names = [f"{i}.json" for i in range(500)]
    text = f'{{"data": "{"x" * 60_000}"}}'
    batch = pa.record_batch(
        {"file_name": names, "content": [text] * 500, "stored_name": names}
    )
    with holding_at_most(8 * MIB):
        written_table = pa.Table.from_batches(task_functions[-1]([batch]))
    assert written_table.to_pydict() == {"file_name": names, "content": [text] * 500}
    assert {
        path.name: path.read_text() for path in tmp_path.iterdir()
    } == dict.fromkeys(names, text)


def test_is_json_udf_validates_responses_with_bounded_memory(spark, monkeypatch):
    monkeypatch.setattr(
        F, "arrow_udf", lambda return_type: lambda func: lambda column: func
    )
    validate_json = is_json(F.col("body"))
    truncated_body = f'["{"x" * 60_000}"'
    bodies = pa.array([truncated_body, f"{truncated_body}]", None] * 250)
    with holding_at_most(8 * MIB):
        assert validate_json(bodies).to_pylist() == [False, True, False] * 250


def test_read_folder_finds_empty_files_with_bounded_memory(
    spark, tmp_path, task_functions
):
    for name in ("empty.json", "empty.bak", ".hidden.json", "_hidden.json"):
        (tmp_path / name).touch()
    read_folder(spark, str(tmp_path), ".json")
    (tmp_path / "folder.json").mkdir()
    for i in range(5000):
        (tmp_path / f"{i}.json").write_text("{}")
    with holding_at_most(MIB // 8):
        assert [batch["path"].to_pylist() for batch in task_functions[-1]([])] == [
            ["empty.json"]
        ]


def test_scan_decodes_large_batch_with_bounded_memory(spark, task_functions):
    scan_cells(table(spark, "raw_files", []))
    text = json.dumps({"data": [{"period": "2020-01", "value": "9" * 200}] * 100})
    batch = pa.record_batch(
        {"file_name": [f"{i}.json" for i in range(600)], "content": [text] * 600}
    )
    with holding_at_most(8 * MIB):
        scanned_table = pa.Table.from_batches(task_functions[-1]([batch]))
    assert scanned_table["file_name"].to_pylist() == batch["file_name"].to_pylist()
    assert scanned_table["n_records"].to_pylist() == [100] * 600


def test_stream_loads_large_batch_with_bounded_memory(spark, tmp_path, task_functions):
    records = [
        {"period": f"2020-{n // 50 + 1:02}", "value": n, "value_note": "x" * 40_000}
        for n in range(500)
    ]
    names = [f"a_{n:03}.json" for n in range(500)]
    texts = [json.dumps({"data": [record]}) for record in records]
    batch = pa.record_batch({"file_name": names, "content": texts})
    input_path = f"{tmp_path}/landed.parquet"
    pq.write_table(pa.table(batch), input_path)
    registry_df = table(spark, "metric_registry", [("a", 1, "m")])
    maintain_long(
        read_input_stream(spark, input_path, "raw_files"),
        registry_df,
        f"{tmp_path}/out",
    ).awaitTermination()
    observations_df = read_published(spark, tmp_path / "out/observations_long")
    assert rows(observations_df, "value", "source") == [
        (n, names[n]) for n in range(0, 500, 50)
    ]
    with holding_at_most(8 * MIB):
        assert sum(map(len, task_functions[-1]([batch]))) == 500


def test_stream_limits_arrow_batch_size(spark, tmp_path, batch_sizes):
    files_df = read_input_stream(
        spark, write_raw_files(tmp_path / "landed.parquet", [40_000] * 500), "raw_files"
    )
    maintain_long(
        files_df, table(spark, "metric_registry", [("a", 1, "m")]), f"{tmp_path}/out"
    ).awaitTermination()
    observations_df = read_published(spark, tmp_path / "out/observations_long")
    assert rows(observations_df, "value", "source") == [
        (n, f"a_{n:03}.json") for n in range(500)
    ]
    assert sum(batch_sizes()) > 500 * 40_000
    assert max(batch_sizes()) <= 5 * MIB


def test_scan_limits_arrow_batch_size_without_splitting_oversized_file(
    spark, tmp_path, batch_sizes
):
    files_df = spark.read.parquet(
        write_raw_files(tmp_path / "landed.parquet", [6 * MIB, *[40_000] * 500])
    )
    assert rows(scan_cells(files_df), "outcome", "n_records") == [("found", 1)] * 501
    oversized_batch_size, *other_sizes = batch_sizes()
    assert 6 * MIB < oversized_batch_size <= 7 * MIB
    assert max(other_sizes) <= 5 * MIB


def test_scan_respects_configured_arrow_batch_size(spark, tmp_path, batch_sizes):
    files_df = spark.read.parquet(
        write_raw_files(tmp_path / "landed.parquet", [40_000] * 500)
    )
    with configured(spark, {"execution.arrow.maxBytesPerBatch": "32m"}):
        assert scan_cells(files_df).count() == 500
    assert len(batch_sizes()) == 1
