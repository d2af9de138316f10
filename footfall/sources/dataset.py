"""Readers for a dataset: a directory that stores each input table as `<name>.parquet`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.session import spread, tune_session

# Default date range for the built-in queries.
FIRST_DAY = date(2024, 1, 1)
AS_OF = date(2024, 3, 3)

# Streams process a backlog in micro-batches of this size, each committed separately.
DEFAULT_BATCH_BYTES = 64 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset table, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table."""
    return tune_session(spark).read.parquet(table_path(data_dir, name))


def read_unparsed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON or base64 strings, partitioned so that parsing uses all cores."""
    return spread(read_table(spark, data_dir, name))


def store_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw typed events, the source table for most queries."""
    return read_table(spark, data_dir, "store_events")


def batch_limit_options(batch_files: int | None) -> dict[str, int]:
    """Return the file source option that caps a micro-batch by file count if given, else bytes."""
    if batch_files is None:
        return {"maxBytesPerTrigger": DEFAULT_BATCH_BYTES}
    return {"maxFilesPerTrigger": batch_files}


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_files: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or a directory that receives new files, as a stream."""
    # File sources only accept directories and globs; the glob `{name}` matches exactly `name`.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).options(**batch_limit_options(batch_files))
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_files: int | None = None
) -> DataFrame:
    """Read a dataset table as a stream."""
    schema = read_table(spark, data_dir, name).schema
    return stream_parquet(spark, table_path(data_dir, name), schema, batch_files)
