"""Streaming metrics for traffic, campaigns, data quality and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, greatest, window

from footfall.functions import utc
from footfall.functions.literals import string_array
from footfall.functions.measures import count_type, percent
from footfall.operators.skew import thin_copies
from footfall.quality import drift
from footfall.quality.rules import STANDARD_RULES
from footfall.schema import AD_CLICK, PAGE_VIEW, PURCHASE
from footfall.sinks.tables import Table, collect_distinct_dates
from footfall.sources.records import good_events
from footfall.streaming.runner import StreamJob, StreamRunner, by_date, by_hour

# Maps each standard rule to its violation count column in the quality monitor.
VIOLATION_COLUMNS = {
    "event_id_not_null": "null_event_id",
    "user_id_not_null": "null_user_id",
    "timestamp_not_null": "null_timestamp",
    "event_type_in_set": "bad_event_type",
    "device_type_in_set": "bad_device_type",
    "price_in_range": "bad_price",
    "revenue_in_range": "bad_revenue",
    "timestamp_in_range": "old_timestamp",
}


def hourly_kpis(records: DataFrame, runner: StreamRunner) -> StreamJob:
    """Aggregate raw records into hourly events, exact users, purchases, revenue and conversion."""
    sum_columns = ("events", "page_views", "purchases", "revenue")
    per_user = (
        good_events(records, ["user_id", "event_type", "revenue"])
        .transform(thin_copies)
        .dropDuplicates(["sequence_number"])
        .groupBy(utc.hour_start().alias("hour_start"), "user_id")
        .agg(count("*"), count_type(PAGE_VIEW), count_type(PURCHASE), F.sum("revenue"))
        .toDF("hour_start", "user_id", *sum_columns)
    )

    def aggregate_by_hour(user_totals: DataFrame) -> DataFrame:
        event_count, *other_sums = [F.sum(name).alias(name) for name in sum_columns]
        active_users = count("user_id").alias("active_users")
        hourly_totals = user_totals.groupBy("hour_start").agg(
            event_count, active_users, *other_sums
        )
        return hourly_totals.withColumn(
            "conversion_rate_pct", percent("purchases", "page_views")
        )

    keys = ["hour_start", "user_id"]
    return runner.keep_summary(
        per_user, "hourly_kpis", keys, by_hour("hour_start"), aggregate_by_hour
    )


def campaign_windows(
    events: DataFrame,
    runner: StreamRunner,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamJob:
    """Maintain each campaign's clicks, conversions and revenue over a sliding window."""
    window_metrics = (
        events.dropna(subset=["ad_campaign_id", "timestamp"])
        .groupBy(
            "ad_campaign_id",
            window("timestamp", length, slide).start.alias("window_start"),
        )
        .agg(
            count("*").alias("interactions"),
            count_type(AD_CLICK).alias("ad_clicks"),
            count_type(PURCHASE).alias("conversions"),
            F.sum("revenue").alias("revenue"),
        )
    )
    keys = ["window_start", "ad_campaign_id"]
    return runner.keep_current(
        window_metrics, "campaign_windows", keys, by_date("window_start")
    )


def quality_monitor(incoming: DataFrame, runner: StreamRunner) -> StreamJob:
    """Maintain standard rule violation counts and a pass/fail flag per hour of `received_at`."""
    violations = {
        VIOLATION_COLUMNS[rule.name]: rule.broken(incoming) for rule in STANDARD_RULES
    }
    hourly_counts = incoming.groupBy(
        utc.hour_start("received_at").alias("hour_start")
    ).agg(
        count("*").alias("events"),
        *[count_if(condition).alias(name) for name, condition in violations.items()],
        count_if(greatest(*violations.values())).alias("bad_events"),
    )
    results = hourly_counts.withColumn("success", col("bad_events") == 0)
    return runner.keep_current(
        results, "quality_verdicts", ["hour_start"], by_date("hour_start")
    )


def drift_monitor(
    incoming: DataFrame, baseline: DataFrame, runner: StreamRunner
) -> StreamJob:
    """Track daily drift of incoming events against baseline statistics, computed only once."""
    date_column = "delivery_date"
    columns = drift.shared_columns(incoming, baseline)
    baseline_table = Table(runner.spark, runner.path_of("drift_baseline"))
    baseline_table.append(drift.compute_column_stats(baseline, columns), "start")

    def compare_to_baseline(stats: DataFrame) -> DataFrame:
        dates = explode(
            string_array(collect_distinct_dates(stats, date_column)).cast("array<date>")
        )
        return drift.compare_column_stats(
            stats, baseline_table.read().withColumn(date_column, dates), [date_column]
        )

    daily_stats = drift.compute_column_stats(
        incoming.withColumn(date_column, utc.date_of("received_at")),
        columns,
        by=[date_column],
    )
    detail_keys = [date_column, "column_name", "value"]
    return runner.keep_summary(
        daily_stats, "drift", detail_keys, date_column, compare_to_baseline
    )
