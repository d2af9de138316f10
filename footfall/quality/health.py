"""Event stream monitoring: traffic anomalies, ingestion health and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from footfall.functions import utc
from footfall.functions.measures import is_type, safe_divide, sum_or_zero
from footfall.operators.joins import union_by_name
from footfall.operators.ranking import exact_median
from footfall.schema import PURCHASE
from footfall.session import materialize
from footfall.sources.records import good_events, open_records

# Candidate values for allowed lateness, from one minute to three days.
LATENESS_THRESHOLDS_MINUTES = (1, 10, 60, 6 * 60, 24 * 60, 72 * 60)

_BASELINE_DAYS = 7


def traffic_anomalies(
    events: DataFrame,
    start_date: date,
    end_date: date,
    factor: int = 3,
    min_difference: int = 10,
) -> DataFrame:
    """Compare each hourly event count with the median for that hour over the previous seven days.

    An hour is flagged as a spike or drop if one count is at least `factor` times the other and they
    differ by at least `min_difference`, which prevents false alerts in low-traffic night hours.
    """
    baseline_start = start_date - timedelta(days=_BASELINE_DAYS)
    hour_spine = events.sparkSession.range(1).select(
        explode(utc.hours_between(baseline_start, end_date)).alias("hour_start")
    )
    events_in_range = events.filter(utc.on_dates(baseline_start, end_date))
    hourly_counts = (
        union_by_name(
            [
                events_in_range.select(
                    utc.hour_start().alias("hour_start"), "timestamp"
                ),
                hour_spine,
            ]
        )
        .groupBy("hour_start")
        .agg(count("timestamp").alias("events"))
    )
    same_hour_window = Window.partitionBy(utc.hour_of("hour_start")).orderBy(
        "hour_start"
    )
    baseline_counts = collect_list("events").over(
        same_hour_window.rowsBetween(-_BASELINE_DAYS, -1)
    )
    actual = col("events")
    expected = col("expected")
    status = (
        when(F.abs(actual - expected) < min_difference, "normal")
        .when(actual >= factor * expected, "spike")
        .when(expected >= factor * actual, "drop")
        .otherwise("normal")
    )
    return (
        hourly_counts.withColumn(
            "expected", get(sort_array(baseline_counts), _BASELINE_DAYS // 2)
        )
        .filter(utc.on_dates(start_date, end_date, "hour_start"))
        .withColumn("status", status)
    )


def ingest_health(records: DataFrame, late_after: timedelta = utc.HOUR) -> DataFrame:
    """Compute volume, duplicate delivery, hot key, bad record and delay metrics per shard and hour."""
    group_keys = ["shard_id", "hour_start"]
    distinct_records = materialize(
        open_records(records)
        .groupBy(
            "sequence_number",
            "shard_id",
            "partition_key",
            utc.hour_start("arrived_at").alias("hour_start"),
            utc.seconds_between("timestamp", "arrived_at").alias("delay"),
        )
        .agg(count("*").alias("deliveries"))
        .drop("sequence_number")
    )
    partition_key_stats = distinct_records.groupBy(*group_keys, "partition_key").agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("records"),
        count_if(col("delay").isNull()).alias("bad_records"),
        count_if(col("delay") > late_after.total_seconds()).alias("late_records"),
        F.max("delay").alias("max_delay"),
    )
    shard_stats = partition_key_stats.groupBy(*group_keys).agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("records").alias("records"),
        F.max("records").alias("top_key_records"),
        F.sum("bad_records").alias("bad_records"),
        F.sum("late_records").alias("late_records"),
        F.max("max_delay").alias("max_delay"),
    )
    median_delays = exact_median(distinct_records, group_keys, "delay", "median_delay")
    return shard_stats.join(median_delays, group_keys, "left").select(
        *shard_stats.drop("max_delay").columns, "median_delay", "max_delay"
    )


def lateness_profile(
    records: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS_MINUTES
) -> DataFrame:
    """Measure the events, purchases and revenue missed at each lateness threshold, in minutes.

    Use this to decide how long after midnight to load a day, or to see what a watermark would drop.
    """

    def build_missed_metrics(minutes: int) -> Column:
        is_late = utc.seconds_between("timestamp", "arrived_at") > minutes * 60
        return struct(
            lit(minutes).alias("wait_minutes"),
            count_if(is_late).alias("missed_events"),
            safe_divide(count_if(is_late), count("*")).alias("missed_share"),
            count_if(is_late & is_type(PURCHASE)).alias("missed_purchases"),
            sum_or_zero(when(is_late, col("revenue"))).alias("missed_revenue"),
        )

    deduplicated_events = good_events(records, ["event_type", "revenue"]).distinct()
    metrics = deduplicated_events.agg(
        array(*map(build_missed_metrics, thresholds)).alias("waits")
    )
    return metrics.select(inline("waits"))
