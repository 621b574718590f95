"""Process Arrow batches in small slices to limit memory usage."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_SLICE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def request_small_batches(spark: SparkSession) -> None:
    """Set the Arrow batch size limit to 4 MiB unless it is already configured. Rows are never split.

    A worker holds one batch while receiving the next, and whole-file rows fill Spark's default 64 MiB batches.
    Spark reads the setting only at execution time, so it is left in place for the rest of the session.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield zero-copy slices in row order, each with at most 1 MiB of text in ``column`` or one oversized row.

    A batch can hold thousands of whole files, which use many times more memory as Python objects.
    """
    for batch in batches:
        start, slice_bytes = 0, 0
        for row_index, row_bytes in enumerate(
            pc.binary_length(batch[column]).fill_null(0).to_pylist()
        ):
            if row_index > start and slice_bytes + row_bytes > _SLICE_BYTES:
                yield batch.slice(start, row_index - start)
                start, slice_bytes = row_index, 0
            slice_bytes += row_bytes
        yield batch.slice(start)
