"""Mutable catalog tables, updated by partition-level copy-on-write.

Changed partitions are written to a new directory, then `ALTER TABLE` updates their locations in
the catalog. SQL users can query the table by name without this library. Superseded directories are
retained unless the writer that created them calls `discard_replaced`.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import count, takewhile
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, xxhash64
from pyspark.sql.types import StructType

from footfall.operators.joins import join_on
from footfall.operators.screening import BloomFilter
from footfall.session import materialize
from footfall.sinks.folders import Folder
from footfall.sinks.tables import NULL_PARTITION, write_to_staging
from footfall.sinks.warehouse import Warehouse

TOMBSTONE_COLUMN = "withdrawn"

_VERSION_PROPERTY = "footfall.version"
_CHANGE_ID = "_change_id"

# Upserts compact files below this size together with the new rows, so small files don't accumulate.
_SMALL_FILE_BYTES = 1 << 20


class CurrentTable:
    """A single-writer warehouse table, registered in the catalog when opened.

    `partition_by` is a column name or a mapping of partition column names to expressions. Tables
    are partitioned by date, hour, key bucket or load, so the partition count does not grow with the
    row count. A partition is identified by its relative path, such as `date=2024-03-01/bucket=5`.
    `keys` is required for `upsert`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        partition_by: str | Mapping[str, Column],
        keys: Sequence[str] = (),
    ) -> None:
        self.warehouse = warehouse
        self.name = name
        self.keys = keys
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        is_column_name = isinstance(partition_by, str)
        self._partition_by = (
            {partition_by: col(partition_by)} if is_column_name else partition_by
        )
        self._folder = Folder(warehouse.spark, f"{warehouse.path}/{name}")
        self.version = 0
        self._own_versions: set[str] = set()
        if warehouse.is_registered(name, self._folder.path):
            self.version = int(warehouse.property_of(name, _VERSION_PROPERTY) or 0)
        else:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            storage_schema = (
                warehouse.spark.range(0)
                .select(*null_columns)
                .withColumns(self._partition_by)
                .schema
            )
            warehouse.create_external(
                name, self._folder.path, "parquet", storage_schema, self._partition_by
            )
        self._catch_up()

    def read(self, condition: Column | None = None) -> DataFrame:
        """Read the table with an optional filter, which may reference partition columns."""
        df = self.warehouse.spark.table(self.warehouse.catalog_name(self.name))
        return (df if condition is None else df.filter(condition)).select(
            *self.schema.names
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partitions that the rows of `df` belong to."""
        values_df = df.select(
            *[expr.alias(name) for name, expr in self._partition_by.items()]
        )
        return sorted(
            row[0] for row in values_df.distinct().select(self._partition()).collect()
        )

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions. The rest are pruned without listing their files."""
        return self.read(self._partition().isin(list(map(unquote, partitions))))

    def read_other_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read all except the given partitions, which are pruned without listing their files."""
        return self.read(~self._partition().isin(list(map(unquote, partitions))))

    def has_applied(self, change_id: str) -> bool:
        """Return whether the latest commit has this ID, as happens when a stream replays a batch."""
        marker_file = f"_v{self.version}/{_CHANGE_ID}"
        return (
            self._folder.has(marker_file)
            and self._folder.read_text(marker_file) == change_id
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        change_id: str | None = None,
        unchanged_df: DataFrame | None = None,
    ) -> int:
        """Overwrite the partitions present in the input and return the number of rows written.

        Any other partitions listed in `partitions` are truncated. The write is skipped if
        `change_id` matches the latest commit. `unchanged_df` holds additional rows, read directly
        from this table, that are copied without a shuffle.
        """
        if change_id and self.has_applied(change_id):
            return 0
        df = self._as_stored(df)
        unchanged_df = None if unchanged_df is None else self._as_stored(unchanged_df)
        staging_dir, row_count = write_to_staging(
            df, self._folder, list(self._partition_by), unchanged_df
        )
        for partition in partitions:
            self._folder.create(f"{staging_dir}/{partition}")
        if change_id:
            self._folder.write_text(f"{staging_dir}/{_CHANGE_ID}", change_id)
        version_dir = f"_v{self.version + 1}"
        self._folder.rename(staging_dir, version_dir)
        self._own_versions.add(version_dir)
        self._catch_up()
        return row_count

    def upsert(
        self,
        df: DataFrame,
        change_id: str | None = None,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
    ) -> list[str]:
        """Upsert rows by key within the partitions they touch, and return those partitions.

        A row with `withdrawn` set to true is a tombstone that only deletes its key. To move a key
        between partitions, include a tombstone for the old partition. Large files are prefiltered
        with a Bloom filter on the keys, so very few of their unchanged rows are shuffled.

        Pass `resolve` if an existing row may take precedence. It receives the new rows plus the
        existing rows that may match an incoming key, including tombstoned keys, and must return
        one row per key.
        """
        df = materialize(df)
        partitions = self.partitions_of(df)
        unchanged_df = None
        keys_df = df.select(
            *[col(key).cast(self.schema[key].dataType) for key in self.keys]
        )
        if TOMBSTONE_COLUMN in df.columns:
            df = df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
        if self.version:
            key_hash = xxhash64(*self.keys)
            existing_df = self.read_partitions(partitions)
            is_small_file = col("_metadata.file_size") < _SMALL_FILE_BYTES
            candidates_df, unchanged_df = BloomFilter(keys_df, key_hash).split(
                existing_df, key_hash, is_small_file
            )
            retained_df = (
                candidates_df
                if resolve
                else join_on(candidates_df, keys_df, self.keys, "anti")
            )
            df = retained_df.unionByName(df)
        self.replace(
            resolve(df) if resolve else df, partitions, change_id, unchanged_df
        )
        return partitions

    def discard_replaced(self) -> list[str]:
        """Permanently delete the superseded partition directories created by this writer.

        Returns the paths of the unreferenced directories left in place: those from earlier runs
        and interrupted writes. Queries still reading a deleted directory will fail.
        """
        partition_dirs = self._partition_folders(self._versions())
        active_dirs = {path.partition("/")[2]: path for path in partition_dirs}
        orphaned_dirs = self._folder.matching("_pending-*")
        for path in sorted(set(partition_dirs) - set(active_dirs.values())):
            if path.partition("/")[0] in self._own_versions:
                self._folder.remove(path)
            else:
                orphaned_dirs.append(path)
        return [self._folder.path_of(path) for path in orphaned_dirs]

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).withColumns(self._partition_by)

    def _versions(self) -> list[int]:
        return sorted(
            int(name.removeprefix("_v")) for name in self._folder.matching("_v*")
        )

    def _partition_folders(self, versions: Sequence[int]) -> list[str]:
        pattern = "/".join(f"{name}=*" for name in self._partition_by)
        return [
            path
            for version in versions
            for path in self._folder.matching(f"_v{version}/{pattern}")
        ]

    def _partition(self) -> Column:
        def format_path_segment(name: str) -> Column:
            value = coalesce(col(name).cast("string"), lit(NULL_PARTITION))
            return concat(lit(f"{name}="), value)

        return concat_ws("/", *map(format_path_segment, self._partition_by))

    def _catch_up(self) -> None:
        """Sync the catalog's partition locations with any unregistered versions.

        This is normally the version just written, or one left by an interrupted job. All remaining
        versions are registered only if the catalog has lost the table, as an in-memory catalog
        does when its session ends.
        """
        if self.version:
            new_versions = list(
                takewhile(
                    lambda version: self._folder.has(f"_v{version}"),
                    count(self.version + 1),
                )
            )
        else:
            new_versions = self._versions()
        if not new_versions:
            return
        partition_dirs = self._partition_folders(new_versions)
        locations = {
            path.partition("/")[2]: self._folder.path_of(path)
            for path in partition_dirs
        }
        self.warehouse.point_partitions(self.name, locations)
        self.version = new_versions[-1]
        self.warehouse.set_properties(self.name, {_VERSION_PROPERTY: str(self.version)})
