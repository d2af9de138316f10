"""Streaming shopper analytics: visits, lifetime value, conversions and abandoned carts."""

from __future__ import annotations

import operator
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    pmod,
    timestamp_micros,
    when,
)

from footfall.functions import utc
from footfall.functions.measures import count_type, is_filled, is_type, value_segment
from footfall.insights.journeys import VISIT_GAP, visit_spans
from footfall.operators.joins import join_on, union_by_name
from footfall.operators.skew import thin_copies
from footfall.operators.timeline import sessionize_intervals, with_range_sums
from footfall.schema import AD_CLICK, ADD_TO_CART, PURCHASE
from footfall.session import materialize
from footfall.sinks.current import TOMBSTONE_COLUMN
from footfall.sinks.tables import Table
from footfall.streaming.runner import StreamJob, StreamRunner, by_date

_MAX_DATE_RANGES = 16


class _BatchDateRanges:
    """A bounded set of date ranges that covers a micro-batch, used for file pruning.

    Stored rows far from every range cannot be affected, so their files can be skipped. A single
    min/max range is not enough, since one bad timestamp can widen it to decades.
    """

    def __init__(self, rows: DataFrame, instant: str) -> None:
        day_rows = rows.select(utc.period_number(instant, utc.DAY)).distinct().collect()
        days = sorted(day for (day,) in day_rows)
        largest_gaps = sorted(pairwise(days), key=lambda pair: pair[0] - pair[1])[
            : _MAX_DATE_RANGES - 1
        ]
        gap_bounds = sorted(
            day for pair in largest_gaps if pair[1] - pair[0] > 1 for day in pair
        )
        range_bounds = [*days[:1], *gap_bounds, *days[-1:]]
        self._stretches = list(zip(range_bounds[::2], range_bounds[1::2]))

    def within(self, margin: timedelta, start: str, end: str | None = None) -> Column:
        """Return a predicate for rows whose timestamp or interval is within `margin` of the batch.

        It may also match other rows. Rows must be partitioned by the `date` on which they end.
        """

        def to_timestamp(epoch_offset: timedelta) -> Column:
            return timestamp_micros(lit(epoch_offset // utc.MICROSECOND))

        predicates = [
            (col("date") >= utc.date_of(to_timestamp(first_day * utc.DAY - margin)))
            & (col(end or start) >= to_timestamp(first_day * utc.DAY - margin))
            & (col(start) <= to_timestamp((last_day + 1) * utc.DAY + margin))
            for first_day, last_day in self._stretches
        ]
        return reduce(operator.or_, predicates, lit(False))


def _filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: list[str]
) -> DataFrame:
    return join_on(stored_df, batch_df.select(*keys).distinct(), keys, "semi")


def live_visits(
    events: DataFrame, runner: StreamRunner, gap: timedelta = VISIT_GAP
) -> StreamJob:
    """Sessionize each user's events, including late ones, splitting on inactivity over `gap`.

    Spark's session windows are either finalized permanently or rewritten in full every batch. This
    job uses the output table as state instead: each batch is merged with nearby visits, and any
    visits superseded by an extension or merge are deleted.
    """
    keys = ["visit_start", "last_event", "user_id"]
    sum_columns = ("events", "purchases", "revenue")

    def build_spans(rows: DataFrame) -> DataFrame:
        measures = (count("*"), count_type(PURCHASE), F.sum("revenue"))
        return visit_spans(
            rows, gap, *[m.alias(n) for m, n in zip(measures, sum_columns)]
        ).drop("period")

    visits_table = runner.table(
        "visits", build_spans(events), keys, by_date("last_event")
    )

    def upsert_visits(batch_df: DataFrame, load_id: str) -> None:
        spans = materialize(build_spans(batch_df))
        is_near_batch = _BatchDateRanges(spans, "visit_start").within(
            2 * gap, "visit_start", "last_event"
        )
        existing = materialize(
            _filter_by_batch_keys(visits_table.read(is_near_batch), spans, ["user_id"])
        )
        merged = (
            sessionize_intervals(
                union_by_name([spans, existing]),
                ["user_id"],
                "visit_start",
                "last_event",
                gap,
            )
            .groupBy("user_id", col("chain_start").alias("visit_start"))
            .agg(
                F.max("last_event").alias("last_event"),
                *[F.sum(n).alias(n) for n in sum_columns],
            )
        )
        upserts = join_on(merged, existing, [*keys, "events"], "anti").withColumn(
            TOMBSTONE_COLUMN, lit(False)
        )
        deletes = join_on(existing, merged, keys, "anti").withColumn(
            TOMBSTONE_COLUMN, lit(True)
        )
        visits_table.upsert(upserts.unionByName(deletes), load_id)

    return StreamJob(
        runner.for_each_batch(events, "visits", upsert_visits), visits_table.read
    )


def _aggregate_user_totals(events: DataFrame) -> DataFrame:
    return (
        events.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.sum("revenue").alias("lifetime_value"),
            count_type(PURCHASE).alias("total_purchases"),
            F.max(utc.date_of()).alias("last_activity_date"),
        )
    )


def _assign_segments(totals: DataFrame) -> DataFrame:
    """Combine each user's initial and streamed totals and assign a segment by lifetime value."""
    return totals.groupBy("user_id").agg(
        F.sum("lifetime_value").alias("lifetime_value"),
        F.sum("total_purchases").alias("total_purchases"),
        F.max("last_activity_date").alias("last_activity_date"),
        value_segment(F.sum("lifetime_value")).alias("customer_segment"),
        F.max("initial_segment").alias("initial_segment"),
    )


def live_segments(
    incoming: DataFrame, history: DataFrame, runner: StreamRunner
) -> StreamJob:
    """Maintain each user's lifetime value and segment, bootstrapped from historical events."""
    initial_table = Table(runner.spark, runner.path_of("starting_users"))
    initial_totals = _aggregate_user_totals(history).withColumn(
        "initial_segment", value_segment("lifetime_value")
    )
    initial_table.append(initial_totals, "start")
    partitioning = {"bucket": runner.warehouse.key_bucket("user_id")}
    segments_table = runner.table(
        "user_segments", _assign_segments(initial_totals), ["user_id"], partitioning
    )
    if not segments_table.version:
        segments_table.replace(_assign_segments(initial_table.read()))

    def upsert_segments(streamed_totals: DataFrame, load_id: str) -> None:
        streamed_totals = materialize(streamed_totals)
        base_totals = _filter_by_batch_keys(
            initial_table.read(), streamed_totals, ["user_id"]
        )
        segments_table.upsert(
            _assign_segments(union_by_name([base_totals, streamed_totals])), load_id
        )

    query = runner.for_each_batch(
        _aggregate_user_totals(incoming), "user_segments", upsert_segments, "update"
    )
    return StreamJob(query, segments_table.read)


def click_conversions(
    events: DataFrame,
    runner: StreamRunner,
    attribution_window: timedelta = timedelta(minutes=30),
    num_salts: int = 4,
) -> StreamJob:
    """Join each ad click to the purchases that follow in its session within `attribution_window`.

    The stream-stream join is keyed by session and a time bucket of that length, with clicks copied
    to the next bucket. This spreads long sessions over many join keys and compares only nearby
    rows. Salting handles skew within a bucket: each purchase gets one of `num_salts` values (the
    `lane` column), and each click is replicated to all of them.
    """
    valid_events = events.filter(is_filled("session_id")).dropna(
        subset=["event_id", "timestamp"]
    )
    click_period = utc.period_number("clicked_at", attribution_window)
    clicks = (
        valid_events.filter(is_type(AD_CLICK) & col("ad_campaign_id").isNotNull())
        .select("session_id", "event_id", "timestamp", "ad_campaign_id")
        .toDF("session_id", "click_id", "clicked_at", "ad_campaign_id")
        .transform(thin_copies)
        .dropDuplicates()
        .withColumn("period", explode(array(click_period, click_period + 1)))
        .withColumn("lane", explode(lit(list(range(num_salts)))))
    )
    purchases = (
        valid_events.filter(is_type(PURCHASE))
        .select("session_id", "event_id", "timestamp", "revenue")
        .toDF("session_id", "purchase_id", "purchased_at", "revenue")
        .transform(thin_copies)
        .dropDuplicates()
        .withColumn("period", utc.period_number("purchased_at", attribution_window))
        .withColumn("lane", pmod(F.hash("purchase_id", "purchased_at"), lit(num_salts)))
    )
    is_in_window = col("purchased_at").between(
        col("clicked_at"), utc.shift_timestamp("clicked_at", attribution_window)
    )
    conversions = clicks.join(purchases, ["session_id", "period", "lane"]).filter(
        is_in_window
    )
    return runner.append(conversions.drop("period", "lane"), "click_conversions")


def abandoned_carts(
    events: DataFrame, runner: StreamRunner, timeout: timedelta = utc.HOUR
) -> StreamJob:
    """Maintain an alert for each add-to-cart event with no matching purchase within `timeout`.

    Alerts are written immediately and become actionable at `due_at`. A purchase made within the
    timeout retracts the alert, no matter how late the purchase event arrives.
    """
    item_keys = ["user_id", "product_id"]
    event_keys = ["timestamp", *item_keys]
    cart_events = events.filter(is_type(ADD_TO_CART, PURCHASE)).dropna(
        subset=event_keys
    )
    cart_events = cart_events.select(*event_keys, "event_type", "price")
    due_at = utc.shift_timestamp("timestamp", timeout).alias("due_at")
    alert_columns = [*item_keys, col("timestamp").alias("carted_at"), due_at, "price"]
    alert_keys = ["carted_at", *item_keys]
    alerts_table = runner.table(
        "cart_alerts",
        cart_events.select(*alert_columns),
        alert_keys,
        by_date("carted_at"),
    )
    purchases_table = runner.table(
        "cart_purchases",
        cart_events.select(*event_keys),
        event_keys,
        by_date("timestamp"),
    )

    def upsert_alerts(batch_df: DataFrame, load_id: str) -> None:
        deduped_df = materialize(
            batch_df.groupBy(*event_keys, "event_type").agg(
                F.max("price").alias("price")
            )
        )
        date_ranges = _BatchDateRanges(deduped_df, "timestamp")
        purchases_table.upsert(
            deduped_df.filter(is_type(PURCHASE)).select(*event_keys), load_id
        )
        purchases = _filter_by_batch_keys(
            purchases_table.read(date_ranges.within(timeout, "timestamp")),
            deduped_df,
            item_keys,
        )
        open_alerts = _filter_by_batch_keys(
            alerts_table.read(date_ranges.within(timeout, "carted_at")),
            deduped_df,
            item_keys,
        )
        open_alerts = open_alerts.withColumnRenamed("carted_at", "timestamp")
        cart_additions = materialize(
            union_by_name([deduped_df.filter(is_type(ADD_TO_CART)), open_alerts])
            .groupBy(*event_keys)
            .agg(
                F.max("price").alias("price"),
                (count("event_type") > 0).alias("is_in_batch"),
                (count("due_at") > 0).alias("is_standing"),
            )
        )
        candidates = with_range_sums(
            cart_additions, purchases, item_keys, {"purchases": lit(1)}, after=timeout
        )
        is_purchased = col("purchases") > 0
        needs_upsert = when(is_purchased, col("is_standing")).otherwise(
            col("is_in_batch")
        )
        alerts_table.upsert(
            candidates.filter(needs_upsert).select(
                *alert_columns, is_purchased.alias(TOMBSTONE_COLUMN)
            ),
            load_id,
        )

    return StreamJob(
        runner.for_each_batch(cart_events, "cart_alerts", upsert_alerts),
        alerts_table.read,
    )
