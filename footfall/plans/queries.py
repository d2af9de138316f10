"""Run the load plans against a dataset. Jobs that write tables use a scratch warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions import utc
from footfall.plans import (
    compaction,
    consolidation,
    gate,
    restatement,
    star,
    transform,
    versions,
)
from footfall.session import create_literal_df, new_scratch_path
from footfall.sinks.tables import collect_distinct_dates
from footfall.sinks.warehouse import Warehouse
from footfall.sources.dataset import read_table, read_unparsed, store_events, table_path


def etl_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event fact table."""
    return transform.build_event_facts(store_events(spark, data_dir))


def etl_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table, with one row per user, session and date."""
    return transform.session_metrics(etl_events(spark, data_dir))


def etl_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product table, with one row per product, category and date."""
    return transform.product_metrics(etl_events(spark, data_dir))


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw lake into Parquet and summarize the result by date."""
    objects = read_unparsed(spark, data_dir, "lake_objects")
    events = compaction.compact_lake(objects, Warehouse.scratch(spark))
    return compaction.summarize_compacted_dates(events.read())


def events_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest version of each stored event and quarantine events without an ID."""
    events = store_events(spark, data_dir)
    versions.quarantine_events_without_id(events, Warehouse.scratch(spark), "dedupe")
    return versions.deduplicate_events(events)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each delivery that are new, resent, changed or missing an ID."""
    incoming = read_table(spark, data_dir, "incoming_events")
    return versions.reconcile_deliveries(store_events(spark, data_dir), incoming)


def session_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored session table with the incoming events and return its rows."""
    events = etl_events(spark, data_dir)
    incoming = read_table(spark, data_dir, "incoming_events")
    session_table = restatement.store_session_metrics(events, Warehouse.scratch(spark))
    restatement.refresh_session_metrics(events, incoming, session_table)
    return session_table.read()


def product_metrics_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the incoming corrections to the stored product table and return the changes."""
    events = etl_events(spark, data_dir)
    incoming = read_table(spark, data_dir, "incoming_events")
    product_table = restatement.store_product_metrics(events, Warehouse.scratch(spark))
    return restatement.restate_product_metrics(events, incoming, product_table)


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored events into a star schema and count fact rows per dimension member."""
    return star.StarSchema(Warehouse.scratch(spark)).load(
        store_events(spark, data_dir), "start"
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history, with one row per period of constant price."""
    return star.price_history(store_events(spark, data_dir))
