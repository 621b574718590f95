"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.sources.files import TemporaryFolder

# Eagerly materializes a DataFrame and returns one backed by the stored result.
Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="crosscurrent-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Best for narrow tables that don't need column pruning."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` to Parquet so that downstream steps get column pruning and accurate size statistics."""
    path = path or new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Return a temporary folder for staged data that can be deleted once a job has published its tables."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``stage`` function whose output is deleted when the context exits."""
    with temporary_folder(spark) as folder:
        yield lambda rows: stage(rows, f"{folder}/{uuid4().hex}")


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` and delete the staged data when the context exits."""
    with workspace(rows.sparkSession) as materialize:
        yield materialize(rows)
