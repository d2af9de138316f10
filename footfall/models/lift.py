"""Incremental purchases per campaign, estimated by coarsened exact matching.

Highly active users both see more ads and buy more, so a naive comparison overstates lift. On the
day of first exposure to a campaign, each user is matched with controls: users who visited that day,
had similar prior history and were not yet exposed. Purchases are counted after exposure for treated
users, and over an equal window after the day's first visit for controls. The estimate is
observational, so confounders not captured by user history are still attributed to the campaign.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    isnotnull,
    lit,
    log2,
    sqrt,
    var_samp,
    when,
    zeroifnull,
)

from footfall.functions import utc
from footfall.functions.measures import count_type, is_type, safe_divide, sum_or_zero
from footfall.operators.joins import join_on
from footfall.operators.timeline import with_range_sums
from footfall.schema import PURCHASE
from footfall.session import materialize

_STRATUM_COLUMNS = ["date", "earlier_days", "earlier_purchases"]


def _log_bin(count: Column, per_doubling: int = 1) -> Column:
    return floor(log2(count + 1) * per_doubling)


def _first_daily_visits(events: DataFrame, is_visit: Column) -> DataFrame:
    """Return each user's first visit per date, stratified by their history before that date."""
    history_window = Window.partitionBy("user_id").orderBy("date")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_activity = events.groupBy("user_id", utc.date_of().alias("date")).agg(
        F.min(when(is_visit, col("timestamp"))).alias("timestamp"),
        count_type(PURCHASE).alias("bought"),
    )
    history_bins = {
        "earlier_days": _log_bin(F.count("*").over(history_window), per_doubling=2),
        "earlier_purchases": _log_bin(zeroifnull(F.sum("bought").over(history_window))),
    }
    return (
        daily_activity.withColumns(history_bins)
        .dropna(subset="timestamp")
        .drop("bought")
    )


def incremental_lift(events: DataFrame, horizon: timedelta = utc.WEEK) -> DataFrame:
    """Estimate each campaign's incremental purchases within `horizon` of first exposure.

    `matched_users` counts the reached users who have controls; the remaining metrics cover only
    those users. `lift` is the ratio of incremental to expected purchases.
    """
    events = events.dropna(subset=["user_id", "timestamp"])
    # A campaign ID on a purchase event may be a result of the purchase rather than its cause.
    is_visit = ~col("event_type").eqNullSafe(PURCHASE)

    def with_purchase_counts(df: DataFrame) -> DataFrame:
        purchases = events.filter(is_type(PURCHASE))
        amounts = {"purchases": lit(1)}
        return materialize(
            with_range_sums(df, purchases, ["user_id"], amounts, after=horizon)
        )

    visits = with_purchase_counts(materialize(_first_daily_visits(events, is_visit)))
    ad_events = events.filter(is_visit & isnotnull("ad_campaign_id"))
    exposures = ad_events.groupBy("ad_campaign_id", "user_id").agg(
        F.min("timestamp").alias("timestamp")
    )
    exposures = with_purchase_counts(materialize(exposures)).select(
        "ad_campaign_id",
        "user_id",
        utc.date_of().alias("since"),
        col("purchases").alias("after"),
    )

    # Derive controls as the stratum minus users exposed so far, to avoid joining them to campaigns.
    purchases = col("purchases").cast("double")
    is_first_day = col("date") == col("since")
    exposed_stats = (
        join_on(visits, exposures, ["user_id"])
        .filter(col("date") >= col("since"))
        .groupBy("ad_campaign_id", *_STRATUM_COLUMNS)
        .agg(
            count_if(is_first_day).alias("reached_users"),
            sum_or_zero(when(is_first_day, col("after"))).alias("reached_sum"),
            F.count("*").alias("exposed_users"),
            F.sum(purchases).alias("exposed_sum"),
        )
    )
    stratum_stats = visits.groupBy(*_STRATUM_COLUMNS).agg(
        F.count("*").alias("all_users"),
        F.sum(purchases).alias("all_sum"),
        var_samp(purchases).alias("spread"),
    )
    campaign_strata = join_on(exposed_stats, stratum_stats, _STRATUM_COLUMNS)

    n_treated = col("reached_users")
    n_control = col("all_users") - col("exposed_users")
    expected = n_treated * safe_divide(col("all_sum") - col("exposed_sum"), n_control)
    variance = col("spread") * n_treated * (1 + safe_divide(n_treated, n_control))
    incremental = col("purchases") - col("expected_purchases")
    return (
        campaign_strata.groupBy("ad_campaign_id")
        .agg(
            F.sum(n_treated).alias("reached_users"),
            F.sum(when(n_control > 0, n_treated).otherwise(0)).alias("matched_users"),
            sum_or_zero(when(n_control > 0, col("reached_sum")))
            .cast("long")
            .alias("purchases"),
            sum_or_zero(expected).alias("expected_purchases"),
            sqrt(F.sum(variance)).alias("standard_error"),
        )
        .withColumn(
            "incremental_purchases", when(col("matched_users") > 0, incremental)
        )
        .withColumn("lift", safe_divide(incremental, "expected_purchases"))
    )
