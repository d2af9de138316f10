"""The warehouse: a directory of tables registered in one catalog database for SQL access."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from footfall.session import new_scratch_path
from footfall.sinks.folders import Folder, path_digest
from footfall.sinks.tables import LOAD_ID, NULL_PARTITION, Table

KEY_BUCKETS_SETTING = "spark.footfall.keyBuckets"
DEFAULT_KEY_BUCKETS = 8

# Table property that identifies the location. It stores a digest because Spark redacts some paths.
_LOCATION_PROPERTY = "footfall.location"


def _quote_sql_string(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(partition_path: str) -> str:
    parts = (map(unquote, part.split("=")) for part in partition_path.split("/"))
    values = (
        f"`{k}` = {'null' if v == NULL_PARTITION else _quote_sql_string(v)}"
        for k, v in parts
    )
    return f"PARTITION ({', '.join(values)})"


class Warehouse:
    """Tables under one root path, registered as external tables in one database."""

    def __init__(
        self, spark: SparkSession, path: str, database: str = "analytics"
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.database = database
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space with a unique database name."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"analytics_{uuid.uuid4().hex[:12]}",
        )

    def table(
        self,
        name: str,
        date_column: str | None = None,
        schema: StructType | None = None,
    ) -> Table:
        """Open an append-only table, which is created on its first load."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, f"{self.path}/{name}", date_column, schema
            )
        return self._tables[name]

    def key_bucket(self, *keys: str) -> Column:
        """Return the hash bucket for `keys`. The configured bucket count is fixed at first use."""
        num_buckets = self.spark.conf.get(KEY_BUCKETS_SETTING, str(DEFAULT_KEY_BUCKETS))
        return pmod(
            xxhash64(*keys), lit(int(self.folder.settled("_key_buckets", num_buckets)))
        )

    def catalog_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.database}`.`{name}`"

    def read(self, name: str) -> DataFrame:
        """Read a registered table by its catalog name."""
        return self.spark.table(self.catalog_name(name)).drop(LOAD_ID)

    def register(self, table: Table, load_id: str | None = None) -> None:
        """Register a table and all its partitions, or add only the partitions of one load."""
        name = table.path.rpartition("/")[2]
        if not self.is_registered(name, table.path):
            self.create_external(
                name, table.path, "parquet", table.schema, table.partition_by
            )
        elif load_id:
            folders = table.partitions_of(load_id)
            self._add_partitions(
                name, {folder: f"{table.path}/{folder}" for folder in folders}
            )
            return
        if self.folder.has(name):
            self.spark.catalog.recoverPartitions(self.catalog_name(name))

    def is_registered(self, name: str, location: str) -> bool:
        """Return whether the table is in the catalog. Raise ValueError on a location mismatch."""
        if not self.spark.catalog.tableExists(self.catalog_name(name)):
            return False
        if self.property_of(name, _LOCATION_PROPERTY) != path_digest(location):
            raise ValueError(
                f"{self.catalog_name(name)} already names a table not at {location}"
            )
        return True

    def create_external(
        self,
        name: str,
        location: str,
        file_format: str,
        schema: StructType,
        partition_by: Iterable[str],
    ) -> None:
        """Create an external table over the files at `location`."""
        qualified_name = self.catalog_name(name)
        default_location = f"{self.path}/{name}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(self.path)}"
        )
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({schema.toNullable().toDDL()}) USING {file_format} "
            f"PARTITIONED BY ({', '.join(f'`{column}`' for column in partition_by)}) "
            f"LOCATION {_quote_sql_string(default_location)} "
            f"TBLPROPERTIES ('{_LOCATION_PROPERTY}' = '{path_digest(location)}')"
        )
        # A table created directly on the output of a stream would lose its schema and partitions.
        if location != default_location:
            self.alter(name, f"SET LOCATION {_quote_sql_string(location)}")

    def alter(self, name: str, clause: str) -> None:
        """Run `ALTER TABLE` on a table."""
        self.spark.sql(f"ALTER TABLE {self.catalog_name(name)} {clause}")

    def retype_columns(self, name: str, schema: StructType) -> None:
        """Change data column types in place via the JVM, as SQL cannot for file-based tables."""
        session_state = self.spark._jsparkSession.sessionState()
        table_id = session_state.sqlParser().parseTableIdentifier(
            self.catalog_name(name)
        )
        jvm_schema = self.spark._jvm.org.apache.spark.sql.types.DataType.fromJson(
            schema.json()
        )
        session_state.catalog().alterTableDataSchema(table_id, jvm_schema)
        self.spark.catalog.refreshTable(self.catalog_name(name))

    def properties(self, name: str) -> dict[str, str]:
        """Return all table properties."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.catalog_name(name)}").collect()
        )

    def property_of(self, name: str, key: str) -> str | None:
        """Return a table property, or None if it is not set."""
        return self.properties(name).get(key)

    def set_properties(self, name: str, properties: Mapping[str, str]) -> None:
        """Set the given table properties."""
        pairs = [
            f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
            for key, value in properties.items()
        ]
        self.alter(name, f"SET TBLPROPERTIES ({', '.join(pairs)})")

    def partitions(self, name: str) -> set[str]:
        """Return the table's registered partitions as directory names."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.catalog_name(name)}")
        return {partition for (partition,) in partitions_df.collect()}

    def point_partitions(self, name: str, locations: Mapping[str, str]) -> None:
        """Set partition locations, adding new partitions. Existing ones stay visible throughout."""
        existing = self.partitions(name)
        for partition in existing & locations.keys():
            location = _quote_sql_string(locations[partition])
            self.alter(name, f"{_partition_clause(partition)} SET LOCATION {location}")
        self._add_partitions(
            name, {p: locations[p] for p in locations.keys() - existing}
        )

    def _add_partitions(self, name: str, locations: Mapping[str, str]) -> None:
        clauses = [
            f"{_partition_clause(p)} LOCATION {_quote_sql_string(path)}"
            for p, path in locations.items()
        ]
        if clauses:
            self.alter(name, f"ADD IF NOT EXISTS {' '.join(clauses)}")
