"""Revenue over time and across dimensions, precomputed for dashboards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    lag,
    map_from_entries,
    struct,
    trunc,
    when,
    zeroifnull,
)

from footfall.functions import utc
from footfall.functions.measures import count_type, is_type, safe_divide, sum_or_zero
from footfall.schema import PURCHASE

CUBE_DIMENSIONS = ("week", "category", "device_type")


def revenue_cube(events: DataFrame) -> DataFrame:
    """Cube events, exact distinct users, purchases and revenue by week, category and device.

    `level` is the grouping ID, a bitmask that distinguishes subtotals from null dimension values:
    4 marks a total over weeks, 2 over categories and 1 over devices. Events are pre-aggregated by
    user and dimensions, so the cube's eightfold expansion applies to those rows, not raw events.
    """
    user_metrics = (
        events.withColumn("week", utc.week_of())
        .groupBy(*CUBE_DIMENSIONS, "user_id")
        .agg(
            count("*").alias("events"),
            count_type(PURCHASE).alias("purchases"),
            F.sum("revenue").alias("revenue"),
        )
    )
    cube = user_metrics.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("events").alias("events"),
        count_distinct("user_id").alias("users"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )
    return cube.select(
        "level", *CUBE_DIMENSIONS, "events", "users", "purchases", "revenue"
    )


def revenue_trend(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute daily revenue per category, filling missing dates with zero.

    Includes a 7-day moving average, a month-to-date total and a 7-day lag.
    """
    daily_revenue = (
        events.filter(utc.on_dates(start_date, end_date))
        .groupBy("category", utc.date_of().alias("date"))
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("category")
        .agg(map_from_entries(collect_list(struct("date", "revenue"))).alias("by_date"))
        .withColumn("date", explode(utc.dates_between(start_date, end_date)))
        .select(
            "category", "date", zeroifnull(col("by_date")[col("date")]).alias("revenue")
        )
    )
    category_window = Window.partitionBy("category").orderBy("date")
    week_window = category_window.rowsBetween(-6, 0)
    month_window = Window.partitionBy("category", trunc("date", "month")).orderBy(
        "date"
    )
    return daily_revenue.withColumns(
        {
            "mean_7d": when(
                count("*").over(week_window) == 7, avg("revenue").over(week_window)
            ),
            "month_to_date": F.sum("revenue").over(month_window),
            "week_ago": lag("revenue", 7).over(category_window),
        }
    )


def revenue_bridge(events: DataFrame, as_of: date) -> DataFrame:
    """Decompose each category's week-over-week change in purchase revenue into its drivers.

    Current traffic, conversion and order value are substituted in that order, so the three effects
    sum to the total change. The effects are null if the previous week had no purchases.
    """
    is_current_week = col("timestamp") >= utc.midnight(as_of - utc.WEEK + utc.DAY)

    def aggregate_week(in_week: Column, suffix: str) -> list[Column]:
        is_purchase_in_week = in_week & is_type(PURCHASE)
        return [
            count_if(in_week).alias(f"events_{suffix}"),
            count_if(is_purchase_in_week).alias(f"purchases_{suffix}"),
            sum_or_zero(when(is_purchase_in_week, col("revenue"))).alias(
                f"revenue_{suffix}"
            ),
        ]

    previous_revenue = col("revenue_before")
    current_revenue = col("revenue_now")
    baseline_revenue = when(col("purchases_before") > 0, previous_revenue)
    traffic_adjusted = baseline_revenue * safe_divide("events_now", "events_before")
    conversion_adjusted = baseline_revenue * safe_divide(
        "purchases_now", "purchases_before"
    )
    return (
        events.filter(utc.on_dates(as_of - 2 * utc.WEEK + utc.DAY, as_of))
        .groupBy("category")
        .agg(
            *aggregate_week(~is_current_week, "before"),
            *aggregate_week(is_current_week, "now"),
        )
        .select(
            "category",
            previous_revenue,
            current_revenue,
            (traffic_adjusted - previous_revenue).alias("traffic_effect"),
            (conversion_adjusted - traffic_adjusted).alias("conversion_effect"),
            (current_revenue - conversion_adjusted).alias("order_value_effect"),
        )
    )
