"""Consolidation of session and product metrics from multiple loads into one row per key.

The batch job aggregates each load independently, so a session with late-arriving events has one
row per load. Sums are additive across those rows, but distinct counts, means and rates are not.
The tables `consolidated_session_metrics` and `consolidated_product_metrics` have one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_distinct, lit

from footfall.operators.joins import join_on, union_by_name
from footfall.plans.etl import open_tables
from footfall.plans.transform import EVENTS, METRIC_TABLES
from footfall.session import materialize, run_concurrently
from footfall.sinks.current import CurrentTable
from footfall.sinks.tables import LOAD_ID, collect_distinct_dates, is_in_dates
from footfall.sinks.warehouse import Warehouse


class IncompleteLoadError(RuntimeError):
    """Raised when a load has been written to the event table but not to all derived tables."""


def consolidate_metrics(warehouse: Warehouse) -> DataFrame:
    """Rebuild the date partitions that have received new loads.

    Returns row counts before and after consolidation for rebuilt dates with multiple loads.
    Interrupted loads must be completed first, so that all tables reflect the same events.
    """
    tables = open_tables(warehouse)
    completed_loads = set.intersection(
        *[set(tables[name].load_ids()) for name in METRIC_TABLES]
    )
    if incomplete_loads := set(tables[EVENTS].load_ids()) - completed_loads:
        raise IncompleteLoadError(f"Complete the load {min(incomplete_loads)} first")
    events = tables[EVENTS].read()

    def consolidate_table(name: str) -> DataFrame:
        _, build_metrics = METRIC_TABLES[name]
        schema = build_metrics(events).schema.toNullable().add("loads", "long")
        table = CurrentTable(warehouse, f"consolidated_{name}", schema, "date")
        by_date = tables[name].read_with_load_ids().groupBy("date")
        date_stats = by_date.agg(
            count_distinct(LOAD_ID).alias("loads"), count("*").alias("rows")
        )
        consolidated = table.read().select("date", "loads").distinct()
        stale_dates = materialize(
            join_on(date_stats, consolidated, consolidated.columns, "anti")
        )
        is_stale = is_in_dates(col("date"), collect_distinct_dates(stale_dates))
        table.replace(
            join_on(
                build_metrics(events.filter(is_stale)), broadcast(stale_dates), ["date"]
            )
        )
        counts_after = table.read(is_stale).groupBy("date").count()
        multi_load_dates = join_on(
            stale_dates.filter("loads > 1"), counts_after, ["date"]
        )
        counts = multi_load_dates.select(lit(name), "date", "rows", "count")
        return counts.toDF("table_name", "date", "rows_before", "rows_after")

    return union_by_name(
        run_concurrently(warehouse.spark, consolidate_table, METRIC_TABLES)
    )
