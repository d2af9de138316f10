"""Transform raw events into the event, session and product tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    pmod,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions import utc
from footfall.functions.measures import count_type, is_type, safe_divide
from footfall.schema import DEVICE_TYPES, EVENT_FIELDS, PURCHASE

EVENTS = "events"
SESSION_METRICS = "session_metrics"
PRODUCT_METRICS = "product_metrics"
# This table exists only in continuously loaded warehouses.
SESSION_PRODUCTS = "session_products"

SESSION_KEYS = ("user_id", "session_id", "date")
PRODUCT_KEYS = ("product_id", "category", "date")


def build_event_facts(raw_events: DataFrame) -> DataFrame:
    """Add the UTC date and hour and the purchase and ad flags to raw events, without cleaning."""
    return raw_events.select(
        *EVENT_FIELDS,
        utc.date_of().alias("date"),
        utc.hour_of().alias("hour"),
        col("event_type").eqNullSafe(PURCHASE).cast("int").alias("is_purchase"),
        col("ad_campaign_id").isNotNull().cast("int").alias("is_ad_driven"),
    )


def _device_sort_key() -> Column:
    """Return a numeric key that sorts events within a date by time, then device, nulls first.

    Different devices tie only if both are non-standard and sort between the same standard ones.
    """
    device = col("device_type")
    epoch_micros = unix_micros("timestamp")
    rank_terms = [
        (device > name).cast("int") + (device >= name).cast("int")
        for name in DEVICE_TYPES
    ]
    time_of_day = zeroifnull(pmod(epoch_micros, lit(utc.DAY // utc.MICROSECOND)))
    return time_of_day * (2 * len(DEVICE_TYPES) + 2) + zeroifnull(sum(rank_terms, 1))


def session_metrics(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate activity per user, session and date, with `extra_aggs` after the standard metrics.

    The device comes from the earliest event. Aggregating a string would force a sort-based
    aggregation, so the device is aggregated as a hash and its name is joined back afterwards.
    """
    device_hash = xxhash64("device_type")
    sessions = events.groupBy(*SESSION_KEYS).agg(
        count("*").alias("total_events"),
        count_type(PURCHASE).alias("purchases"),
        F.sum("revenue").alias("session_revenue"),
        count_distinct("product_id").alias("unique_products_viewed"),
        min_by(device_hash, _device_sort_key()).alias("device_code"),
        *extra_aggs,
    )
    devices = (
        events.select("device_type")
        .distinct()
        .groupBy(device_hash.alias("device_code"))
    )
    joined = sessions.join(
        devices.agg(F.min("device_type").alias("device_type")), "device_code"
    )
    return joined.select(
        *sessions.withColumnRenamed("device_code", "device_type").columns
    )


def product_aggregates(condition: Column) -> list[Column]:
    """Return the product table's aggregate expressions over events that match `condition`.

    Every event counts as a view regardless of type, so conversion is purchases per interaction.
    """
    views = count_if(condition)
    purchases = count_if(condition & is_type(PURCHASE))
    return [
        views.alias("total_views"),
        purchases.alias("total_purchases"),
        F.sum(when(condition, col("revenue"))).alias("total_revenue"),
        avg(when(condition, col("price"))).alias("avg_price"),
        safe_divide(purchases, views).alias("conversion_rate"),
    ]


def product_metrics(events: DataFrame) -> DataFrame:
    """Compute views, purchases, revenue, mean price and conversion by product, category and date."""
    return events.groupBy(*PRODUCT_KEYS).agg(*product_aggregates(lit(True)))


# Key columns and builder function for each table derived from the event table.
METRIC_TABLES = {
    SESSION_METRICS: (SESSION_KEYS, session_metrics),
    PRODUCT_METRICS: (PRODUCT_KEYS, product_metrics),
}


def build_warehouse_tables(raw_events: DataFrame) -> dict[str, DataFrame]:
    """Build the event, session and product tables from raw events, keyed by table name."""
    events = build_event_facts(raw_events)
    return {
        EVENTS: events,
        **{name: build(events) for name, (_, build) in METRIC_TABLES.items()},
    }
