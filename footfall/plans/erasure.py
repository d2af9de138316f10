"""Erase user data from the raw objects and the three tables derived from their events.

Only date partitions that contain a listed user are rewritten. The product table is restated first,
while the events still identify the affected dates, so an interrupted erasure is safe to rerun.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from footfall.functions import utc
from footfall.operators.joins import join_on, union_by_name
from footfall.plans.transform import (
    EVENTS,
    PRODUCT_METRICS,
    SESSION_METRICS,
    product_metrics,
    build_warehouse_tables,
)
from footfall.schema import EVENT_COLUMNS, EVENT_FIELDS
from footfall.session import create_literal_df, materialize, run_concurrently, store
from footfall.sinks.current import CurrentTable
from footfall.sinks.warehouse import Warehouse
from footfall.sources.lake import parse_objects

LAKE = "lake"

_USER_DATA_TABLES = (LAKE, EVENTS, SESSION_METRICS)
_REVENUE_COLUMNS = {
    EVENTS: "revenue",
    SESSION_METRICS: "session_revenue",
    PRODUCT_METRICS: "total_revenue",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureReport:
    """The result of an erasure, including items that need manual follow-up.

    accounts: `rows_before`, `rows_after` and `revenue_after` per table (`place`) and `date`.
    unchecked: the `object_key` of each corrupt raw object, whose user cannot be determined.
    leftovers: orphaned directories from earlier runs. They may contain erased rows, so the
        erasure is complete only once their owner has deleted them.
    """

    accounts: DataFrame
    unchecked: DataFrame
    leftovers: list[str]


def _build_erasable_tables(
    objects: DataFrame, raw_events: DataFrame
) -> dict[str, DataFrame]:
    """Build each table's rows. Objects include `user_id` so erasures need not parse them again."""
    dated_objects = objects.select(
        "object_key", "modified_at", "body", utc.date_of("modified_at").alias("date")
    )
    return {
        LAKE: parse_objects(dated_objects, ["user_id"]),
        **build_warehouse_tables(raw_events),
    }


class ErasableTables:
    """Date-partitioned catalog tables for lake objects, events, sessions and products."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = spark = warehouse.spark
        objects = create_literal_df(
            spark, [], "object_key string, modified_at timestamp, body string"
        )
        raw_events = create_literal_df(
            spark, [], ", ".join(f"{n} {EVENT_COLUMNS[n]}" for n in EVENT_FIELDS)
        )
        self.tables = {
            name: CurrentTable(warehouse, name, df.schema, "date")
            for name, df in _build_erasable_tables(objects, raw_events).items()
        }

    @property
    def is_filled(self) -> bool:
        """Whether every table has completed its initial load."""
        return all(table.version for table in self.tables.values())

    def start_from(self, objects: DataFrame, raw_events: DataFrame) -> None:
        """Load any uninitialized tables from lake objects and raw events."""
        table_dfs = _build_erasable_tables(objects, raw_events)
        uninitialized = [table for table in self.tables.values() if not table.version]
        run_concurrently(
            self.spark,
            lambda table: table.replace(table_dfs[table.name]),
            uninitialized,
        )

    def erase(self, users: DataFrame) -> ErasureReport:
        """Delete the users listed in the `user_id` column and recompute the affected metrics.

        IDs are matched exactly and nulls are ignored. Erasure is idempotent, and erasing users in
        several batches gives the same result.
        """
        if not self.is_filled:
            raise RuntimeError(
                "Fill all places first, or a later fill would bring the users back"
            )
        users = store(users.select("user_id").dropna().distinct(), "erased-users")
        counts_before = materialize(self._holdings().drop("revenue"))
        self._restate_products(users)
        run_concurrently(
            self.spark, lambda name: self._drop_rows(name, users), _USER_DATA_TABLES
        )

        remaining = union_by_name(
            [self._rows_of(name, users).select("user_id") for name in _USER_DATA_TABLES]
        )
        if not remaining.isEmpty():
            raise RuntimeError(
                "Rows of listed users are left; does another job write the tables?"
            )
        orphaned_paths = [
            path for table in self.tables.values() for path in table.discard_replaced()
        ]
        corrupt_objects = materialize(
            self.tables[LAKE].read(col("is_corrupt")).select("object_key")
        )
        if count := corrupt_objects.count():
            _log.warning(
                "%d objects could not be checked; see is_corrupt in %s", count, LAKE
            )
        return ErasureReport(
            self._accounts(counts_before), corrupt_objects, orphaned_paths
        )

    def _rows_of(self, table_name: str, users: DataFrame) -> DataFrame:
        return join_on(self.tables[table_name].read(), users, ["user_id"], "semi")

    def _without(
        self, table_name: str, users: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows to retain in partitions containing `users`, and those partitions."""
        table = self.tables[table_name]
        partitions = table.partitions_of(self._rows_of(table_name, users))
        return (
            join_on(table.read_partitions(partitions), users, ["user_id"], "anti"),
            partitions,
        )

    def _restate_products(self, users: DataFrame) -> None:
        retained_events, partitions = self._without(EVENTS, users)
        if partitions:
            self.tables[PRODUCT_METRICS].replace(
                product_metrics(retained_events), partitions
            )

    def _drop_rows(self, table_name: str, users: DataFrame) -> None:
        retained_rows, partitions = self._without(table_name, users)
        if partitions:
            self.tables[table_name].replace(retained_rows, partitions)

    def _holdings(self) -> DataFrame:
        """Return the row count and revenue per table (`place`) and `date`."""

        def select_revenue(name: str) -> DataFrame:
            revenue = (
                [col(_REVENUE_COLUMNS[name]).alias("revenue")]
                if name in _REVENUE_COLUMNS
                else []
            )
            return (
                self.tables[name]
                .read()
                .select(lit(name).alias("place"), "date", *revenue)
            )

        grouped = union_by_name([select_revenue(name) for name in self.tables]).groupBy(
            "place", "date"
        )
        return grouped.agg(
            F.count("*").alias("rows"), F.sum("revenue").alias("revenue")
        )

    def _accounts(self, counts_before: DataFrame) -> DataFrame:
        counts_before = counts_before.withColumnRenamed("rows", "rows_before")
        joined = join_on(counts_before, self._holdings(), ["place", "date"], "left")
        after_cols = [
            zeroifnull("rows").alias("rows_after"),
            col("revenue").alias("revenue_after"),
        ]
        return materialize(joined.select(*counts_before.columns, *after_cols))
