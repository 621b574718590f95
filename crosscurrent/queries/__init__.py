"""Predefined queries over a data folder containing the input tables as ``NAME.parquet``.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that publish tables write to a
new directory under ``spark.checkpoint.dir``; call the underlying job to choose the output path.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crosscurrent.queries import (
    analysis,
    archive,
    catalogs,
    comparisons,
    ingestion,
    models,
    records,
    streams,
    updates,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in (
            ingestion,
            archive,
            catalogs,
            records,
            updates,
            analysis,
            comparisons,
            models,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
