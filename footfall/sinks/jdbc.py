"""Exactly-once export of tables to an external SQL warehouse.

Spark's JDBC writer commits per task, so a task retried after executor loss can duplicate rows, and
an interrupted job leaves a partial write. Rows are therefore written to staging tables first. Once
the row counts are verified, a single warehouse transaction merges them into the target tables and
records the load ID, making the export idempotent.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, to_json, when

from footfall.session import (
    create_literal_df,
    is_single_node,
    new_scratch_path,
    run_concurrently,
)
from footfall.sinks.tables import Dates

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.footfall.export."
MAX_STAGING_ATTEMPTS = 3
ROW_KEY = "row_key"

_LOAD_LOG_TABLE = "export_log"


def with_row_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `row_key` column so the export upserts rows on `keys`.

    Keys are hashed because databases handle nulls, long strings and trailing spaces differently.
    """
    return rows.withColumn(ROW_KEY, sha2(to_json(struct(*keys)), 256))


@dataclass(frozen=True)
class SqlWarehouse:
    """An external SQL database. `options` are passed to Spark's JDBC writer.

    Some databases reject NaN and infinite values; set `finite_only` to write them as null.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    schema: str = "analytics"
    connections: int = 8
    finite_only: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> SqlWarehouse | None:
        """The one named by `spark.footfall.export.url`, or None without that setting.

        Under the same prefix stand `user`, `password`, `schema`, `connections` and any options.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        kwargs = {
            key: settings.pop(key)
            for key in ("url", "user", "password", "schema")
            if key in settings
        }
        connections = int(settings.pop("connections", cls.connections))
        return cls(**kwargs, connections=connections, options=settings)

    @property
    def properties(self) -> dict[str, str]:
        """JDBC connection properties, combining credentials and options."""
        credentials = {"user": self.user, "password": self.password}
        return {
            **{k: v for k, v in credentials.items() if v is not None},
            **self.options,
        }

    def append(self, rows: DataFrame, table: str, **options: str) -> None:
        """Append rows to a table, creating it if it does not exist."""
        if self.finite_only:
            double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
            rows = rows.withColumns(
                {c: when(F.abs(c) < math.inf, col(c)) for c in double_columns}
            )
        if ROW_KEY in rows.columns:
            options["createTableColumnTypes"] = f"{ROW_KEY} VARCHAR(64)"
        writer = rows.write.options(
            numPartitions=self.connections, batchsize=10_000, **options
        )
        writer.jdbc(self.url, f"{self.schema}.{table}", "append", self.properties)

    def read(
        self, spark: SparkSession, table: str, dates: Dates | None = None
    ) -> DataFrame:
        """Read a table. If given, `dates` set the partition bounds for a parallel JDBC read."""
        sorted_dates = sorted(filter(None, dates or []))
        partitioning = {"partitionColumn": "date", "numPartitions": self.connections}
        partitioning = (
            {
                **partitioning,
                "lowerBound": sorted_dates[0],
                "upperBound": sorted_dates[-1],
            }
            if sorted_dates
            else {}
        )
        reader = spark.read.options(fetchsize=10_000, **partitioning)
        return reader.jdbc(
            self.url, f"{self.schema}.{table}", properties=self.properties
        )


class _Connection:
    """A driver-side JDBC connection for short statements that Spark's writer cannot execute."""

    def __init__(self, spark: SparkSession, target: SqlWarehouse) -> None:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(target.properties)
        self._jdbc = spark._jvm.java.sql.DriverManager.getConnection(
            target.url, properties
        )
        self._quote = self._jdbc.getMetaData().getIdentifierQuoteString()

    def names(self, *columns: str) -> str:
        return ", ".join(f"{self._quote}{column}{self._quote}" for column in columns)

    def run(self, sql: str, *parameters: str | int) -> list[tuple]:
        with closing(self._jdbc.prepareStatement(sql)) as statement:
            for index, parameter in enumerate(parameters, start=1):
                statement.setObject(index, parameter)
            if not statement.execute():
                return []
            result_set, rows = statement.getResultSet(), []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append(
                    tuple(result_set.getObject(index) for index in column_indexes)
                )
            return rows

    def take_over(
        self, schema: str, staging_table: str, table: str, columns: Sequence[str]
    ) -> None:
        column_list = self.names(*columns)
        key_column = self.names(ROW_KEY)
        source = f"{schema}.{staging_table}"
        target = f"{schema}.{table}"
        if ROW_KEY in columns:
            self.run(
                f"DELETE FROM {target} WHERE {key_column} IN (SELECT {key_column} FROM {source})"
            )
        self.run(
            f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source}"
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._jdbc.setAutoCommit(False)
        try:
            yield
            self._jdbc.commit()
        except BaseException:
            self._jdbc.rollback()
            raise
        finally:
            self._jdbc.setAutoCommit(True)

    def close(self) -> None:
        self._jdbc.close()


def _write_staging_table(
    rows: DataFrame, name: str, target: SqlWarehouse, staging_tables: list[str]
) -> tuple[str, int]:
    """Write rows to a new staging table and return its name and row count.

    Retries with a fresh table on a row count mismatch. Each table is recorded in `staging_tables`
    for cleanup.
    """
    expected_count = rows.count()
    for _ in range(MAX_STAGING_ATTEMPTS):
        staging_tables.append(staging_table := f"{name}_stage_{uuid.uuid4().hex[:12]}")
        target.append(rows.repartition(target.connections), staging_table)
        with closing(_Connection(rows.sparkSession, target)) as conn:
            [(actual_count,)] = conn.run(
                f"SELECT COUNT(*) FROM {target.schema}.{staging_table}"
            )
        if actual_count == expected_count:
            return staging_table, expected_count
        log.warning(
            "%s holds %d rows instead of %d; staging again",
            staging_table,
            actual_count,
            expected_count,
        )
    raise RuntimeError(f"Could not stage {name} without doubled rows")


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: SqlWarehouse,
    load_id: str,
) -> dict[str, int]:
    """Export tables atomically, once per `load_id`, and return their row counts.

    Rows keyed by `with_row_key` are upserted; all others are appended.
    """
    empty_log_df = create_literal_df(
        spark, [], "load_id string, table_name string, loaded_rows bigint"
    )
    column_types = "load_id VARCHAR(255), table_name VARCHAR(255)"
    target.append(empty_log_df, _LOAD_LOG_TABLE, createTableColumnTypes=column_types)
    log_table = f"{target.schema}.{_LOAD_LOG_TABLE}"
    staging_tables = []

    with closing(_Connection(spark, target)) as conn:
        column_list = conn.names("table_name", "loaded_rows")
        key_column = conn.names("load_id")
        if logged_counts := conn.run(
            f"SELECT {column_list} FROM {log_table} WHERE {key_column} = ?", load_id
        ):
            log.warning("Load %s was exported earlier and is not sent again", load_id)
            return {name: int(count) for name, count in logged_counts}
        try:
            for name, rows in tables.items():
                target.append(rows.limit(0), name)
            staging_results = run_concurrently(
                spark,
                lambda table: _write_staging_table(
                    tables[table], table, target, staging_tables
                ),
                tables,
            )
            with conn.transaction():
                for name, (staging_table, count) in zip(tables, staging_results):
                    conn.take_over(
                        target.schema, staging_table, name, tables[name].columns
                    )
                    conn.run(
                        f"INSERT INTO {log_table} VALUES (?, ?, ?)",
                        load_id,
                        name,
                        count,
                    )
        finally:
            for staging_table in staging_tables:
                with suppress(Py4JJavaError):
                    conn.run(f"DROP TABLE {target.schema}.{staging_table}")
    row_counts = {name: count for name, (_, count) in zip(tables, staging_results)}
    log.info("Load %s exported %s", load_id, row_counts)
    return row_counts


@contextmanager
def rehearsal_warehouse(spark: SparkSession) -> Iterator[SqlWarehouse]:
    """Yield an embedded Derby database in scratch storage for dry runs without a real warehouse.

    The database is only accessible from the driver process, so it cannot be used on a cluster.
    """
    if not is_single_node(spark):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    db_path = urlparse(new_scratch_path(spark, "rehearsal")).path
    set_property = spark._jvm.java.lang.System.setProperty
    set_property("derby.stream.error.file", f"{db_path}.log")
    # A dry run does not need crash durability, so skip disk syncs.
    set_property("derby.system.durability", "test")
    try:
        yield SqlWarehouse(f"jdbc:derby:{db_path};create=true", finite_only=True)
    finally:
        # Derby reports a successful shutdown by raising an error.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(
                f"jdbc:derby:{db_path};shutdown=true"
            )


def resolve_warehouse(
    spark: SparkSession, target: SqlWarehouse | None
) -> AbstractContextManager[SqlWarehouse]:
    """Use `target`, falling back to the session's configured warehouse, then to embedded Derby."""
    target = target or SqlWarehouse.from_settings(spark)
    return nullcontext(target) if target else rehearsal_warehouse(spark)
