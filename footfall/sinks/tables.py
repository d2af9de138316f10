"""Append-only partitioned Parquet tables with atomic, idempotent loads.

Spark writes each load to a hidden staging directory, which is committed by a single rename to the
partition `load_id=<id>`. Interrupted loads are never visible and existing load IDs are skipped, so
rerunning a job neither loses nor duplicates rows. Any Parquet reader sees only committed data.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from footfall.sinks.folders import Folder

LOAD_ID = "load_id"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition dates as YYYY-MM-DD strings; None represents the null partition.
Dates = Collection[str | None]


def collect_distinct_dates(
    rows: DataFrame, date: Column | str = "date"
) -> list[str | None]:
    """Collect the sorted distinct dates. The result is bounded at one value per calendar day."""
    dates_df = rows.select(date).toDF("day").distinct()
    dates = [row.day for row in dates_df.select(col("day").cast("string")).collect()]
    return sorted(dates, key=lambda day: day or "")


def is_in_dates(date: Column, dates: Dates) -> Column:
    """Return a predicate that matches any of `dates`, where None matches null."""
    is_match = date.isin([lit(day).cast("date") for day in dates if day is not None])
    return is_match | date.isNull() if None in dates else is_match


def write_to_staging(
    rows: DataFrame,
    folder: Folder,
    partition_by: Sequence[str],
    existing_df: DataFrame | None = None,
) -> tuple[str, int]:
    """Write rows to a new hidden staging directory and return its name and the row count.

    Rebalancing avoids small files while splitting skewed partitions across tasks. `existing_df`
    comes from files that are already partitioned, so it is written too but skips the shuffle.
    """
    staging_dir = f"_pending-{uuid.uuid4().hex}"
    observation = Observation()
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    if existing_df is not None:
        rows = rows.unionByName(existing_df)
    observed_df = rows.observe(observation, count("*").alias("rows"))
    observed_df.write.partitionBy(*partition_by).parquet(folder.path_of(staging_dir))
    return staging_dir, observation.get["rows"]


def _load_partition_name(load_id: str) -> str:
    return f"{LOAD_ID}={quote(load_id, safe='')}"


class Table:
    """A single-writer table, partitioned by load ID and optionally by a date column.

    `schema` is only required to read the table while it is still empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str | None = None,
        schema: StructType | None = None,
    ) -> None:
        self.spark = spark
        self._dated_by = [date_column] if date_column else []
        self._folder = Folder(spark, path)
        self._schema = schema

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._folder.path

    @property
    def partition_by(self) -> list[str]:
        """The partition columns."""
        return [LOAD_ID, *self._dated_by]

    @property
    def schema(self) -> StructType:
        """The table schema, with `load_id` as the last column."""
        if self._schema is None:
            if not self.load_ids():
                raise FileNotFoundError(f"Nothing has been loaded into {self.path}")
            df = self.spark.read.parquet(self.path).drop(LOAD_ID)
            date_casts = {name: col(name).cast("date") for name in self._dated_by}
            self._schema = df.withColumns(date_casts).schema
        return StructType(list(self._schema)).add(LOAD_ID, "string")

    def has(self, load_id: str) -> bool:
        """Return whether the load has been committed."""
        return self._folder.has(_load_partition_name(load_id))

    def load_ids(self) -> list[str]:
        """Return all committed load IDs in alphabetical order."""
        return [
            unquote(name.partition("=")[2])
            for name in self._folder.matching(f"{LOAD_ID}=*")
        ]

    def partitions_of(self, load_id: str) -> list[str]:
        """Return a load's partition directories, relative to the table root."""
        glob_parts = [
            _load_partition_name(load_id),
            *[f"{name}=*" for name in self._dated_by],
        ]
        return self._folder.matching("/".join(glob_parts))

    def append(self, rows: DataFrame, load_id: str) -> int:
        """Append rows unless `load_id` is already committed, and return the load's row count."""
        self._schema = rows.schema
        if self.has(load_id):
            return self.read_load(load_id).count()
        staging_dir, row_count = write_to_staging(rows, self._folder, self._dated_by)
        self._folder.rename(staging_dir, _load_partition_name(load_id))
        return row_count

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later loads are not visible in it."""
        return self.read_with_load_ids().drop(LOAD_ID)

    def read_with_load_ids(self) -> DataFrame:
        """Read the table, including the `load_id` column."""
        return self._read(".")

    def read_load(self, load_id: str) -> DataFrame:
        """Read a single load without listing the files of other loads."""
        return self._read(_load_partition_name(load_id)).drop(LOAD_ID)

    def _read(self, relative_path: str) -> DataFrame:
        schema = self.schema
        if not self._folder.has(relative_path):
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(self._folder.path_of(relative_path)).select(*schema.names)
