"""Decode archived files into narrow, typed rows.

This is the only place where file contents are decoded. Decoding runs map-side in Arrow
batches, so joins and aggregations shuffle only the fields they need rather than whole files.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosscurrent.functions.file_names import parse_file_name
from crosscurrent.functions.json_text import (
    JsonNumber,
    decode_envelope,
    extract_raw_member,
)
from crosscurrent.functions.payloads import at
from crosscurrent.functions.slices import slice_batches, request_small_batches
from crosscurrent.sources.archive import TYPED_PARAMS

EnvelopeReader = Callable[[dict, str], Iterable[dict]]


def read_envelopes(
    files: DataFrame,
    reader: EnvelopeReader,
    columns_ddl: str,
    unreadable: dict | None = None,
    number: Callable = JsonNumber,
) -> DataFrame:
    """Apply ``reader(envelope, text)`` to each readable file and return its rows with ``file_name``.

    ``columns_ddl`` is the schema of the reader's rows. A file that isn't a single JSON object with a ``data``
    member yields the fallback row ``unreadable``, or is skipped if that is ``None``. ``number`` parses the
    text of every JSON number. As a side effect, the session of ``files`` stays configured for small
    Arrow batches; see ``request_small_batches``.
    """
    schema = StructType.fromDDL(f"file_name string, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)
    fallback = [] if unreadable is None else [unreadable]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content"):
            rows = []
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                text = content.as_py()
                envelope = decode_envelope(text, number)
                rows += [
                    {"file_name": name, **row}
                    for row in (reader(envelope, text) if envelope else fallback)
                ]
            yield from pa.Table.from_pylist(rows, arrow_schema).to_batches()

    request_small_batches(files.sparkSession)
    return files.select("file_name", "content").mapInArrow(decode_batches, schema)


def filter_valid_file_names(files: DataFrame) -> DataFrame:
    """Keep rows whose ``file_name`` matches the archive's naming pattern, adding ``dataset`` and ``fetched_at``."""
    return files.withColumns(parse_file_name()).dropna(subset="fetched_at")


def parse_envelopes(files: DataFrame) -> DataFrame:
    """Parse each file's request parameters and response ``body`` into columns.

    ``reason`` is ``misnamed`` or ``unreadable`` for files that should be excluded from a typed archive.
    """

    def extract_fields(envelope: dict, text: str) -> Iterator[dict]:
        yield {
            "body": extract_raw_member(text, "data"),
            **{name: at(envelope, "params", name) for name in TYPED_PARAMS},
        }

    columns_ddl = ", ".join(f"{name} string" for name in (*TYPED_PARAMS, "body"))
    parsed = read_envelopes(
        files, extract_fields, columns_ddl, unreadable={}
    ).withColumns(parse_file_name())
    reason = F.when(F.col("fetched_at").isNull(), "misnamed").when(
        F.col("body").isNull(), "unreadable"
    )
    return parsed.select(
        "file_name",
        "dataset",
        "fetched_at",
        *TYPED_PARAMS,
        "body",
        reason.alias("reason"),
    )
