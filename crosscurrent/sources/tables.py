"""Versioned Parquet tables with atomic commits, so that a failed or interrupted job cannot corrupt them.

Spark's ``overwrite`` mode deletes existing data before writing. Here every write goes to a new
folder and is committed by creating a numbered manifest that lists the table's data folders.
Readers always see a consistent snapshot, and a job can read the same table that it is overwriting.
"""

import json
from collections import Counter
from collections.abc import Collection
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crosscurrent.schema import ENTITY_KEYS, Keys
from crosscurrent.sources import files

# A partition is compacted once it has this many parts.
_MAX_PARTS = 32

# The entity bucket count for incrementally updated tables, and the target rows per bucket for tables of known size.
BUCKETS = 8
_ROWS_PER_BUCKET = 5_000_000


class Partitioning(NamedTuple):
    """A partition spec based on a calendar unit or hash bucket, which keeps partition cardinality low."""

    name: str
    expression: str

    def column(self) -> Column:
        return F.expr(self.expression).cast("string")

    def values_in(self, df: DataFrame) -> list[str]:
        """Return the distinct non-null partition values in ``df``."""
        return [
            value
            for (value,) in df.select(self.column()).distinct().collect()
            if value is not None
        ]


# New figures and revisions are concentrated in recent years, so most updates don't touch older partitions.
BY_PERIOD_YEAR = Partitioning("period_year", "year(period)")
BY_YEAR = Partitioning("period_year", "yr")
BY_FETCH_DAY = Partitioning("fetch_day", "fetched_at")
BY_FETCH_MONTH = Partitioning("fetch_month", "trunc(fetched_at, 'month')")


def by_entity(
    buckets: int = BUCKETS, by: Keys = ENTITY_KEYS, within: Partitioning | None = None
) -> Partitioning:
    """Partition by a hash of the entity keys, so that loading a few series touches only a few partitions."""
    bucket_expr = (
        f"pmod(xxhash64({', '.join(f'string(`{name}`)' for name in by)}), {buckets})"
        if by
        else "0"
    )
    if not within:
        return Partitioning("bucket", bucket_expr)
    return Partitioning(
        f"{within.name}_bucket",
        f"concat(string({within.expression}), '-', string({bucket_expr}))",
    )


def figure_partitioning(n_rows: int, by: Keys = ENTITY_KEYS) -> Partitioning:
    """Return year and entity bucket partitioning for a full write of a long or wide table, sized for ``n_rows``."""
    return by_entity(n_rows // _ROWS_PER_BUCKET + 1, by, BY_PERIOD_YEAR)


class Part(NamedTuple):
    """One data folder of a table, with its partition value and the ID of the load that appended it."""

    folder: str
    partition: str | None
    load: str | None


class StagedVersion(NamedTuple):
    """A full table version that has been written but is not visible to readers until ``commit_atomically``."""

    table: "Table"
    rows: DataFrame
    parts: list[Part]

    def read(self) -> DataFrame:
        return self.table._read_parts(self.parts, self.rows.schema)


class Table:
    """A versioned table stored at ``path``. Supports one writer at a time and never deletes earlier versions."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._view: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table with the partitioning recorded in its manifest."""
        partitioning = cls(spark, path)._describe()["partitioning"]
        return cls(spark, path, partitioning and Partitioning(*partitioning))

    def version(self) -> int:
        """Return the latest manifest number. Exponential search avoids listing the many manifests a stream creates."""
        version, stride = 0, 1
        while stride:
            if self._has_version(version + stride):
                version, stride = version + stride, 2 * stride
            else:
                stride //= 2
        return version

    def exists(self) -> bool:
        return self._current() is not None

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions."""
        return {part.partition for part in self._parts() if part.partition is not None}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``. Later writes don't affect the result."""
        manifest = self._describe()
        parts = [Part(*part) for part in manifest["parts"]]
        selected_parts = [
            part for part in parts if partitions is None or part.partition in partitions
        ]
        return self._read_parts(selected_parts, StructType.fromJson(manifest["schema"]))

    def expose(self, name: str) -> "Table":
        """Register the table as a temporary view that is refreshed on every write made through this instance."""
        self._view = name
        self.read().createOrReplaceTempView(name)
        return self

    def replace(self, df: DataFrame) -> "Table":
        """Overwrite the whole table."""
        return self._commit(df, self._write(df))

    def prepare(self, df: DataFrame) -> StagedVersion:
        """Stage a full overwrite of the table without committing it."""
        return StagedVersion(self, df, self._write(df))

    def replace_partitions(self, df: DataFrame, also: Collection[str] = ()) -> "Table":
        """Overwrite the partitions present in ``df`` and those listed in ``also``, leaving the others unchanged."""
        existing_parts = self._parts_fitting(df)
        new_parts = self._write(df)
        overwritten = {*also, *(part.partition for part in new_parts)}
        return self._commit(
            df,
            [part for part in existing_parts if part.partition not in overwritten]
            + new_parts,
        )

    def append(self, df: DataFrame, load: str) -> "Table":
        """Append ``df`` under the ID ``load``. Re-appending the latest load replaces it, so retries are idempotent.

        An empty load adds no part or version to an existing table. Earlier loads are compacted as they accumulate.
        """
        existing_parts = self._parts_fitting(df)
        retained_parts = [part for part in existing_parts if part.load != load]
        new_parts = self._write(df, load)
        if self.exists() and retained_parts + new_parts == existing_parts:
            return self
        return self._commit(df, self._gathered(retained_parts, df.schema) + new_parts)

    def upsert(self, df: DataFrame, keys: Keys) -> "Table":
        """Upsert ``df`` on ``keys``. Stage ``df`` first, because it is evaluated more than once.

        A partition is rewritten only if it contains a matching key or is due for compaction. Otherwise
        the new rows are appended to it.
        """
        if not self.exists():
            return self.replace(df)
        if not self.partitioning:
            return self.replace(_upsert_rows(self.read(), df, keys))
        existing_parts = self._parts_fitting(df)
        affected_partitions = self.partitioning.values_in(df)
        part_counts = Counter(part.partition for part in existing_parts)
        to_rewrite = {
            partition
            for partition in affected_partitions
            if part_counts[partition] >= _MAX_PARTS
        }
        to_rewrite.update(
            self.partitioning.values_in(
                self.read(affected_partitions).join(df, list(keys), "left_semi")
            )
        )
        merged_df = _upsert_rows(self.read(to_rewrite), df, keys)
        return self._commit(
            merged_df,
            [part for part in existing_parts if part.partition not in to_rewrite]
            + self._write(merged_df),
        )

    def superseded_folders(self) -> list[str]:
        """Return the data folders not referenced by the current version, for a retention job to expire."""
        referenced = {part.folder.partition("/")[0] for part in self._parts()}
        names = files.list_folder(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("data-") and name not in referenced
        ]

    def _current(self) -> dict | None:
        """Return the latest committed manifest, skipping those from incomplete multi-table commits."""
        for version in range(self.version(), 0, -1):
            manifest = json.loads(
                files.read_text(self.spark, self._version_file(version))
            )
            marker = manifest.get("awaits")
            if (
                not marker
                or files.exists(self.spark, self._own_copy(marker))
                or files.exists(self.spark, marker)
            ):
                return manifest
        return None

    def _own_copy(self, marker: str) -> str:
        return f"{self.path}/_versions/{marker.rpartition('/')[2]}"

    def _describe(self) -> dict:
        if not (manifest := self._current()):
            raise FileNotFoundError(f"no table has been published in {self.path}")
        return manifest

    def _read_parts(self, parts: Collection[Part], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{part.folder}" for part in parts]
        )

    def _has_version(self, version: int) -> bool:
        return files.exists(self.spark, self._version_file(version))

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010}.json"

    def _parts(self) -> list[Part]:
        return [Part(*part) for part in self._describe()["parts"]]

    def _parts_fitting(self, df: DataFrame) -> list[Part]:
        """Return the current parts after validating that the schema and partitioning match the stored table."""
        if not self.exists():
            return []
        manifest = self._describe()
        stored_dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(manifest["schema"])
        }
        if stored_dtypes != dict(df.dtypes) or tuple(
            manifest["partitioning"] or ()
        ) != (self.partitioning or ()):
            raise ValueError(
                f"{self.path} has other columns or another partitioning; replace it in full"
            )
        return [Part(*part) for part in manifest["parts"]]

    def _gathered(self, parts: list[Part], schema: StructType) -> list[Part]:
        """Compact accumulated loads. Previously compacted parts form a separate tier to limit write amplification."""
        part_counts = Counter((part.partition, bool(part.load)) for part in parts)
        to_compact = {
            part
            for part in parts
            if part_counts[part.partition, bool(part.load)] >= _MAX_PARTS
        }
        if not to_compact:
            return parts
        return [part for part in parts if part not in to_compact] + self._write(
            self._read_parts(to_compact, schema)
        )

    def _write(self, df: DataFrame, load: str | None = None) -> list[Part]:
        folder = f"data-{uuid4().hex}"
        if not self.partitioning:
            df.write.parquet(f"{self.path}/{folder}")
            is_empty_load = (
                self.spark.read.schema(df.schema)
                .parquet(f"{self.path}/{folder}")
                .isEmpty()
                if load
                else False
            )
            return [] if is_empty_load else [Part(folder, None, load)]
        partition_col = self.partitioning.name
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        rebalanced_df = df.withColumn(partition_col, self.partitioning.column()).hint(
            "rebalance", partition_col
        )
        rebalanced_df.write.partitionBy(partition_col).parquet(f"{self.path}/{folder}")
        entries = files.list_folder(self.spark, f"{self.path}/{folder}")
        return [
            Part(f"{folder}/{entry}", entry.removeprefix(f"{partition_col}="), load)
            for entry in entries
        ]

    def _commit(
        self, df: DataFrame, parts: list[Part], marker: str | None = None
    ) -> "Table":
        manifest = dict(
            schema=df.schema.jsonValue(),
            partitioning=self.partitioning,
            parts=parts,
            awaits=marker,
        )
        files.create_text_atomically(
            self.spark, self._version_file(self.version() + 1), json.dumps(manifest)
        )
        return self.expose(self._view) if self._view else self


def _upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Keys
) -> DataFrame:
    return (
        existing_df.join(updates_df, list(keys), "left_anti")
        .unionByName(updates_df)
        .select(existing_df.columns)
    )


def commit_atomically(*staged_versions: StagedVersion) -> None:
    """Commit several tables atomically, so that a failure never leaves a mix of old and new versions.

    A single commit marker makes all new versions visible. Each table then gets a copy, so it can be moved independently.
    """
    first_table, *other_tables = (version.table for version in staged_versions)
    marker = f"{first_table.path}/_versions/switch-{uuid4().hex}"
    for table, df, parts in staged_versions:
        table._commit(df, parts, files.absolute_path(first_table.spark, marker))
    files.create_text_atomically(first_table.spark, marker, "")
    for table in other_tables:
        files.create_text_atomically(table.spark, table._own_copy(marker), "")


def publish(
    df: DataFrame, path: str, partitioning: Partitioning | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the committed snapshot."""
    return Table(df.sparkSession, path, partitioning).replace(df).read()
