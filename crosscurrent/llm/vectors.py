"""Prepare embedding DataFrames and convert them to matrices inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscurrent.llm.rows import deduplicate_by_key


def prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, deduplicated by ``vec_id``."""
    return deduplicate_by_key(
        embeddings.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep non-null, non-zero vectors whose elements are all finite, and add their ``dimension``."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return vectors.filter(
        is_finite & F.exists("embedding", lambda x: x != 0)
    ).withColumn("dimension", F.size("embedding"))


def as_matrix(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and a float64 matrix with one row per id. Vectors must have equal dimensions."""
    sorted_vectors = vectors.sort_by("vec_id")
    values = pc.list_flatten(sorted_vectors["embedding"]).to_numpy().astype(np.float64)
    return sorted_vectors["vec_id"].to_numpy(), values.reshape(len(sorted_vectors), -1)
