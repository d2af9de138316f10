"""Incrementally update the stored session and product tables.

Both jobs find the dates affected by a change, recompute metrics from those dates' events, and
overwrite only those partitions. Recomputing instead of applying deltas makes them idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from footfall.functions import utc
from footfall.operators.joins import join_on, union_by_name
from footfall.plans.transform import (
    PRODUCT_KEYS,
    PRODUCT_METRICS,
    SESSION_METRICS,
    build_event_facts,
    product_aggregates,
    product_metrics,
    session_metrics,
)
from footfall.plans.versions import latest_version, find_stored_versions
from footfall.session import materialize
from footfall.sinks.current import TOMBSTONE_COLUMN, CurrentTable
from footfall.sinks.tables import collect_distinct_dates, is_in_dates
from footfall.sinks.warehouse import Warehouse

_CORRECTED_FIELDS = (
    "timestamp",
    "event_type",
    "product_id",
    "category",
    "price",
    "revenue",
)


def store_session_metrics(events: DataFrame, warehouse: Warehouse) -> CurrentTable:
    """Write a date-partitioned session table from event facts, with `added_events` set to 0."""
    metrics = session_metrics(events, lit(0).cast("long").alias("added_events"))
    session_table = CurrentTable(warehouse, SESSION_METRICS, metrics.schema, "date")
    session_table.replace(metrics)
    return session_table


def store_product_metrics(events: DataFrame, warehouse: Warehouse) -> CurrentTable:
    """Write a date-partitioned product table from event facts."""
    metrics = product_metrics(events)
    product_table = CurrentTable(
        warehouse, PRODUCT_METRICS, metrics.schema, "date", PRODUCT_KEYS
    )
    product_table.replace(metrics)
    return product_table


def refresh_session_metrics(
    events: DataFrame, incoming: DataFrame, session_table: CurrentTable
) -> None:
    """Update the session table with incoming events whose ID is not in the stored event facts.

    `incoming` must contain everything received since `events` was stored. The `added_events` column
    counts how many of each row's events came from `incoming`.
    """
    existing_ids = find_stored_versions(events, incoming).select("event_id").distinct()
    new_events = materialize(
        build_event_facts(join_on(incoming, existing_ids, ["event_id"], "anti"))
    )
    dates = collect_distinct_dates(new_events)
    affected_events = union_by_name(
        [
            events.filter(is_in_dates(col("date"), dates)),
            new_events.withColumn("is_added", lit(True)),
        ]
    )
    refreshed = session_metrics(
        affected_events, count("is_added").alias("added_events")
    )
    session_table.replace(refreshed)


def compute_product_changes(events: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the product rows to insert, update or delete to reflect the incoming events.

    The latest version of each incoming event supersedes all stored rows with the same ID.
    """
    corrections = materialize(
        incoming.dropna(subset="event_id")
        .groupBy("event_id")
        .agg(latest_version(_CORRECTED_FIELDS).alias("newest"))
        .select("event_id", "newest.*", lit(True).alias("is_added"))
        .withColumn("date", utc.date_of())
    )
    superseded_ids = corrections.select("event_id", lit(True).alias("is_withdrawn"))
    dates = collect_distinct_dates(
        union_by_name([find_stored_versions(events, corrections), corrections])
    )
    affected_events = events.filter(is_in_dates(col("date"), dates))
    combined = union_by_name(
        [join_on(affected_events, superseded_ids, ["event_id"], "left"), corrections]
    )

    added_count = count("is_added")
    superseded_count = count("is_withdrawn")
    action = (
        when(added_count == count("*"), "insert")
        .when(superseded_count == count("*"), "delete")
        .when(added_count + superseded_count > 0, "update")
    )
    measures = product_aggregates(col("is_withdrawn").isNull())
    metrics = combined.groupBy(*PRODUCT_KEYS).agg(action.alias("action"), *measures)
    return metrics.dropna(subset="action")


def restate_product_metrics(
    events: DataFrame, incoming: DataFrame, product_table: CurrentTable
) -> DataFrame:
    """Apply corrections to a stored product table and return the changes."""
    changes = materialize(compute_product_changes(events, incoming))
    product_table.upsert(
        changes.withColumn(TOMBSTONE_COLUMN, col("action") == "delete").drop("action")
    )
    return changes
