"""Standard reports. Each takes events with a UTC `date` column and scans them once.

Reports with a lookback window include all dates from `days` days before `as_of` (default: today),
with no upper bound. Null keys form their own group and sort last.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    inline,
    lit,
    rint,
    struct,
)

from footfall.functions import utc
from footfall.functions.measures import (
    count_type,
    percent,
    value_segment,
    round_to_cents,
)
from footfall.operators.ranking import top_per_group
from footfall.schema import FUNNEL_STEPS, PAGE_VIEW, PURCHASE

MONTH_DAYS = 30
WEEK_DAYS = 7


def recent(events: DataFrame, as_of: date | None, days: int) -> DataFrame:
    """Filter events to the lookback window.

    The lower bound is applied twice: on `date` for partition pruning in the warehouse table, and
    on `timestamp` for predicate pushdown to the Parquet scan of raw events, whose date is derived.
    """
    start_date = (as_of or utc.today()) - timedelta(days=days)
    return events.filter((col("date") >= start_date) & utc.on_dates(start_date, None))


def _count_distinct_users() -> Column:
    return count_distinct("user_id")


def _purchases_per_page_view() -> Column:
    return percent(count_type(PURCHASE), count_type(PAGE_VIEW))


def _revenue_per_event() -> Column:
    """Return the average revenue per event, rounded to cents.

    Summing whole micro-units avoids floating-point error, so exact half cents round correctly.
    """
    revenue_micros = F.sum(rint(col("revenue") * 1_000_000))
    return F.round(revenue_micros / (count("*") * 10_000)) / 100


def daily(
    events: DataFrame, as_of: date | None = None, days: int = MONTH_DAYS
) -> DataFrame:
    """Compute active users, revenue and purchases per page view by date, newest first."""
    return (
        recent(events, as_of, days)
        .groupBy("date")
        .agg(
            _count_distinct_users().alias("daily_active_users"),
            F.sum("revenue").alias("total_revenue"),
            count_type(PURCHASE).alias("total_purchases"),
            count_type(PAGE_VIEW).alias("total_page_views"),
            _purchases_per_page_view().alias("conversion_rate_pct"),
        )
        .orderBy(desc("date"))
    )


def top_products(
    events: DataFrame, as_of: date | None = None, days: int = WEEK_DAYS, top_n: int = 5
) -> DataFrame:
    """Return the top products by revenue in each category, breaking ties by product ID."""
    product_metrics = (
        recent(events, as_of, days)
        .groupBy("category", "product_id")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            count_type(PURCHASE).alias("purchases"),
            count("*").alias("total_interactions"),
        )
    )
    rank_order = [
        round_to_cents("total_revenue").desc_nulls_last(),
        asc_nulls_last("product_id"),
    ]
    return (
        top_per_group(product_metrics, ["category"], rank_order, top_n)
        .withColumn("conversion_rate", percent("purchases", "total_interactions"))
        .orderBy(asc_nulls_last("category"), "rank")
        .drop("rank")
    )


def user_profiles(events: DataFrame) -> DataFrame:
    """Compute sessions, lifetime value, purchases, last activity and value segment per user."""
    return (
        events.groupBy("user_id")
        .agg(
            count_distinct("session_id").alias("total_sessions"),
            F.sum("revenue").alias("lifetime_value"),
            count_type(PURCHASE).alias("total_purchases"),
            F.max("date").alias("last_activity_date"),
        )
        .withColumn("customer_segment", value_segment("lifetime_value"))
    )


def segments(events: DataFrame) -> DataFrame:
    """Compute user count and average lifetime value, purchases and sessions per value segment."""
    return (
        user_profiles(events)
        .groupBy("customer_segment")
        .agg(
            count("*").alias("user_count"),
            avg("lifetime_value").alias("avg_lifetime_value"),
            avg("total_purchases").alias("avg_purchases"),
            avg("total_sessions").alias("avg_sessions"),
        )
        .orderBy(desc_nulls_last("avg_lifetime_value"))
    )


def campaigns(
    events: DataFrame,
    as_of: date | None = None,
    days: int = MONTH_DAYS,
    min_events: int = 100,
) -> DataFrame:
    """Compute reach, revenue and conversion rate per campaign, highest revenue first.

    Campaigns with fewer than `min_events` events are excluded.
    """
    return (
        recent(events, as_of, days)
        .filter(col("ad_campaign_id").isNotNull())
        .groupBy("ad_campaign_id")
        .agg(
            _count_distinct_users().alias("unique_users_reached"),
            count("*").alias("total_ad_interactions"),
            F.sum("revenue").alias("attributed_revenue"),
            count_type(PURCHASE).alias("conversions"),
            _revenue_per_event().alias("revenue_per_interaction"),
        )
        .filter(col("total_ad_interactions") >= min_events)
        .withColumn(
            "conversion_rate_pct", percent("conversions", "total_ad_interactions")
        )
        .orderBy(desc_nulls_last("attributed_revenue"), "ad_campaign_id")
    )


def devices(
    events: DataFrame, as_of: date | None = None, days: int = WEEK_DAYS
) -> DataFrame:
    """Compute users, revenue and conversion rate per device type.

    `avg_revenue_per_user` is a per-event average; the name is kept for dashboard compatibility.
    """
    return (
        recent(events, as_of, days)
        .groupBy("device_type")
        .agg(
            _count_distinct_users().alias("unique_users"),
            avg("revenue").alias("avg_revenue_per_user"),
            count_type(PURCHASE).alias("purchases"),
            count_type(PAGE_VIEW).alias("page_views"),
            _purchases_per_page_view().alias("conversion_rate"),
        )
        .orderBy(desc_nulls_last("avg_revenue_per_user"), asc_nulls_last("device_type"))
    )


def locations(
    events: DataFrame, as_of: date | None = None, days: int = WEEK_DAYS
) -> DataFrame:
    """Compute users, cities, revenue and conversion rate per country and device type.

    The input must have a `location` column.
    """
    user_metrics = (
        recent(events, as_of, days)
        .groupBy("location.country", "device_type", "location.city", "user_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            count_type(PURCHASE).alias("purchases"),
            count_type(PAGE_VIEW).alias("page_views"),
        )
    )
    return (
        user_metrics.groupBy("country", "device_type")
        .agg(
            _count_distinct_users().alias("unique_users"),
            count_distinct("city").alias("cities"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("purchases").alias("purchases"),
            F.sum("page_views").alias("page_views"),
        )
        .withColumn("conversion_rate", percent("purchases", "page_views"))
    )


def hourly(
    events: DataFrame, as_of: date | None = None, days: int = WEEK_DAYS
) -> DataFrame:
    """Aggregate traffic and revenue by UTC hour of day across the lookback window."""
    return (
        recent(events, as_of, days)
        .groupBy(utc.hour_of().alias("hour_of_day"))
        .agg(
            count("*").alias("total_events"),
            _count_distinct_users().alias("unique_users"),
            F.sum("revenue").alias("hourly_revenue"),
            avg("revenue").alias("avg_revenue_per_event"),
        )
        .orderBy("hour_of_day")
    )


def funnel_flags(
    events: DataFrame, as_of: date | None = None, days: int = WEEK_DAYS
) -> DataFrame:
    """Flag the funnel steps reached, in any order, and sum revenue per session and user."""
    flags = [
        (count_type(step) > 0).cast("int").alias(f"has_{step}") for step in FUNNEL_STEPS
    ]
    sessions = recent(events, as_of, days).groupBy("session_id", "user_id")
    return sessions.agg(*flags, F.sum("revenue").alias("session_revenue"))


def funnel(
    events: DataFrame, as_of: date | None = None, days: int = WEEK_DAYS
) -> DataFrame:
    """Compute the count and percentage of sessions that reached each funnel step."""
    step_metrics = [
        struct(
            lit(label).alias("funnel_step"),
            F.sum(f"has_{step}").alias("sessions_count"),
            percent(F.sum(f"has_{step}"), count("*")).alias("percentage"),
        )
        for step, label in FUNNEL_STEPS.items()
    ]
    totals = funnel_flags(events, as_of, days).agg(array(*step_metrics).alias("steps"))
    return totals.select(inline("steps"))
