"""The raw archive: one JSON envelope per dataset and fetch day, kept as an audit trail."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosscurrent.functions.json_text import unescape
from crosscurrent.functions.slices import slice_batches
from crosscurrent.schema import SCHEMAS
from crosscurrent.sources import files
from crosscurrent.sources.scratch import checkpoint, stage

# The request parameters that a compacted archive stores as columns.
TYPED_PARAMS = ("series_code", "start_period", "end_period", "keyword")

# By default, a file stream skips files over a week older than the newest one, which would drop restored or moved files.
UNLIMITED_FILE_AGE = "365000d"

# Escapes for patterns that would allow path traversal, make a path invalid or hide a file from Spark.
_NAME_ESCAPES = {
    "%": "%25",
    "/": "%2F",
    ":": "%3A",
    r"\\": "%5C",
    r"\x00": "%00",
    r"\A\.": "%2E",
    r"\A_": "%5F",
}

# Names over the limit are stored as marker + digest + date suffix. The original name becomes the first JSON field.
_MAX_NAME_BYTES = 255
_DIGEST_MARKER = "%%"
_DATE_SUFFIX_PATTERN = r"_[0-9]{4}-[0-9]{2}-[0-9]{2}\.[a-z.]{1,20}\z"
_FILE_NAME_FIELD_PATTERN = r'\A\{"file_name": "([^"]*)",'

_BYTES_PER_TASK = 16 << 20
_NAMES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Archive:
    """A folder of envelope files, optionally combined with older files compacted into the ``packed`` table.

    Both are read as rows of ``file_name`` and ``content``. A file in the folder takes precedence over
    a compacted file with the same name.
    """

    spark: SparkSession
    folder: str
    packed: DataFrame | None = None

    def files(self, suffix: str = "") -> DataFrame:
        """Return the archive's current files. If a date ``suffix`` is given, only matching files are opened."""
        if self.packed is None:
            return read_folder(self.spark, self.folder, suffix)
        packed_df = (
            self.packed.filter(F.col("file_name").endswith(suffix))
            if suffix
            else self.packed
        )
        if not files.exists(self.spark, self.folder):
            return packed_df
        folder_df = read_folder(self.spark, self.folder, suffix)
        return packed_df.join(
            common_file_names(packed_df, folder_df), "file_name", "left_anti"
        ).unionByName(folder_df)

    def writing(self, envelopes: DataFrame) -> DataFrame:
        """Return a DataFrame that writes each non-null ``content`` to ``file_name`` as a side effect.

        Nothing is written until an action runs on the result, whose ``content`` is the text of the file.
        Each file is written to a temporary path and then renamed, so failed or retried tasks are safe.
        """
        uri = files.qualified_uri(self.spark, self.folder)

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, folder = _resolve_filesystem(uri)
            filesystem.create_dir(folder)
            temp_path = f"{folder}/.{uuid4().hex}.draft"
            for batch in slice_batches(batches, "content"):
                texts = [
                    text and unescape(text) for text in batch["content"].to_pylist()
                ]
                for stored_name, original_name, text in zip(
                    batch["stored_name"].to_pylist(), batch["file_name"], texts
                ):
                    if text is not None:
                        if stored_name.startswith(_DIGEST_MARKER):
                            text = f'{{"file_name": "{quote(original_name.as_py())}",{text.removeprefix("{")}'
                        with filesystem.open_output_stream(temp_path) as stream:
                            stream.write(text.encode())
                        filesystem.move(temp_path, f"{folder}/{stored_name}")
                written_content = pa.array(texts, batch["content"].type)
                yield batch.drop_columns(["content", "stored_name"]).append_column(
                    "content", written_content
                )

        df = envelopes.select(*envelopes.drop("content").columns, "content")
        return df.withColumn(
            "stored_name", _encode_file_name(F.col("file_name"))
        ).mapInArrow(write_batches, df.schema)


def common_file_names(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` values present in both DataFrames.

    The result is staged so that Spark knows its size and can broadcast it when small, avoiding a shuffle of file content.
    """
    return stage(
        old_df.select("file_name").join(new_df.select("file_name"), "file_name")
    )


def read_folder(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Read each non-hidden file ending in ``suffix`` as one row. ``content`` is null for invalid UTF-8."""
    if not files.exists(spark, folder):
        return spark.createDataFrame([], SCHEMAS["raw_files"])
    uri = files.qualified_uri(spark, folder)

    def find_empty_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_files = _list_empty_files(uri, suffix)
        while names := list(islice(empty_files, _NAMES_PER_BATCH)):
            yield pa.record_batch({"path": pa.array(names, pa.string())})

    binary_df = spark.read.load(folder, "binaryFile", pathGlobFilter=f"*{suffix}")
    # Spark adds an open cost of several MB per file, so without coalescing each task would read only a few dozen files.
    size_bytes = int(binary_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    binary_df = binary_df.coalesce(
        max(spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK)
    )
    # Spark skips empty files, but the data quality checks need to report them as corrupt.
    empty_files_df = checkpoint(
        spark.range(1, numPartitions=1).mapInArrow(find_empty_files, "path string")
    )
    return _decode_files(
        binary_df.select("path", "content").unionByName(
            empty_files_df.withColumn("content", F.lit(b""))
        )
    )


def _list_empty_files(uri: str, suffix: str) -> Iterator[str]:
    """Yield the names of non-hidden empty files. Local folders use ``os.scandir`` because Arrow lists eagerly."""

    def should_include(name: str) -> bool:
        return name.endswith(suffix) and not name.startswith((".", "_"))

    filesystem, path = _resolve_filesystem(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (
                entry.name
                for entry in entries
                if should_include(entry.name)
                and entry.is_file()
                and not entry.stat().st_size
            )
    else:
        entries = filesystem.get_file_info(fs.FileSelector(path))
        yield from (
            entry.base_name
            for entry in entries
            if entry.size == 0 and should_include(entry.base_name)
        )


def read_folder_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Read a folder's non-empty files as a stream. Each file is read once, even if it is later overwritten."""
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return _decode_files(
        reader.load(
            folder,
            "binaryFile",
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
    )


def _decode_files(binary_df: DataFrame) -> DataFrame:
    name = F.substring_index("path", "/", -1)
    text = F.try_validate_utf8(F.col("content").cast("string"))
    is_hashed = name.startswith(_DIGEST_MARKER) & text.rlike(_FILE_NAME_FIELD_PATTERN)
    name = F.when(
        is_hashed, F.regexp_extract(text, _FILE_NAME_FIELD_PATTERN, 1)
    ).otherwise(name)
    return binary_df.select(
        F.coalesce(
            F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name
        ).alias("file_name"),
        F.when(is_hashed, F.regexp_replace(text, _FILE_NAME_FIELD_PATTERN, "{"))
        .otherwise(text)
        .alias("content"),
    )


def serialize_envelope(fetched_at: Column, params: Column, body: Column) -> Column:
    """Serialize an envelope to JSON text, embedding ``body`` verbatim. The result is null if ``body`` is null."""
    return F.concat(
        F.format_string(
            '{\n  "fetched_at": "%s",\n  "params": ', fetched_at.cast("string")
        ),
        F.to_json(params, {"ignoreNullFields": "false"}),
        F.lit(',\n  "data": '),
        body,
        F.lit("\n}\n"),
    )


def unpack(responses: DataFrame) -> DataFrame:
    """Convert a compacted archive back to rows of ``file_name`` and ``content`` for jobs that read raw files."""
    content = serialize_envelope(
        F.col("fetched_at"), F.struct(*TYPED_PARAMS), F.col("body")
    )
    return responses.select("file_name", content.alias("content"))


def _encode_file_name(file_name: Column) -> Column:
    escaped = file_name
    for pattern, replacement in _NAME_ESCAPES.items():
        escaped = F.regexp_replace(escaped, pattern, replacement)
    hashed_name = F.concat(
        F.lit(_DIGEST_MARKER),
        F.sha2(file_name, 256),
        F.regexp_extract(file_name, _DATE_SUFFIX_PATTERN, 0),
    )
    return F.when(F.octet_length(escaped) <= _MAX_NAME_BYTES, escaped).otherwise(
        hashed_name
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
