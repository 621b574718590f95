"""Read the input tables, in batch or as streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crosscurrent.schema import SCHEMAS, require_columns
from crosscurrent.sources import files
from crosscurrent.sources.archive import UNLIMITED_FILE_AGE, read_folder, unpack
from crosscurrent.sources.tables import Table


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table within a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from a data folder using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``path``, validate its columns and cast them to the declared schema.

    ``path`` is a published table, Parquet, or CSV with a header (for manually maintained lists).
    ``raw_files`` may also be a compacted archive or, unless the path ends in ``.parquet``, a folder of envelope files.
    """
    path = path.rstrip("/")
    schema = StructType.fromDDL(SCHEMAS[name])
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    if path.endswith(".csv"):
        df = spark.read.csv(path, header=True, escape='"', mode="FAILFAST")
    elif not files.is_file(spark, path) and Table(spark, path).exists():
        df = Table(spark, path).read()
    elif name == "raw_files" and not path.endswith(".parquet"):
        df = read_folder(spark, path)
    else:
        df = spark.read.parquet(path)
    if name == "raw_files" and "body" in df.columns:
        df = unpack(df)
    require_columns(df, schema.names, path)
    return df.select(*[df[field.name].cast(field.dataType) for field in schema])


def read_input_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files that land in ``path`` as a stream of the input table ``name``."""
    if files.is_file(spark, path):
        # The file stream source requires a directory or a glob, so build a glob that matches only this file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(path)
