"""Predict churn: the risk that a recently active user is inactive for the next two weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, log, log1p, when

from footfall.functions import utc
from footfall.models.classifier import fit_classifier
from footfall.session import materialize

ACTIVITY_WINDOW = timedelta(days=28)
HORIZON = timedelta(days=14)


def _snapshot(active_dates: DataFrame, as_of_date: date) -> DataFrame:
    """Compute activity features and churn labels for users recently active as of a date."""
    days_ago = datediff(lit(as_of_date), "date")
    is_recent = days_ago.between(0, ACTIVITY_WINDOW.days - 1)
    users = active_dates.groupBy("user_id").agg(
        count_if(is_recent).cast("int").alias("active_days"),
        F.max(when(is_recent, col("date"))).alias("last_active"),
        (count_if(days_ago.between(-HORIZON.days, -1)) == 0)
        .cast("int")
        .alias("churned"),
        F.min(when(is_recent, days_ago)).alias("days_since_last"),
        F.max(when(is_recent, days_ago)).alias("days_since_first"),
        count_if(days_ago.between(0, HORIZON.days - 1)).alias("latest_days"),
    )
    return users.filter(col("active_days") > 0)


def churn_risk(events: DataFrame, as_of_date: date) -> DataFrame:
    """Score users active in the four weeks through `as_of_date`, without using later data.

    The model is trained on a snapshot from two weeks earlier, whose labels are known by that date.
    `churned` is the actual outcome, based on the events available.
    """
    training_date = as_of_date - HORIZON
    active_dates = materialize(
        events.filter(
            utc.on_dates(training_date - ACTIVITY_WINDOW, as_of_date + HORIZON)
        )
        .select("user_id", utc.date_of().alias("date"))
        .dropna()
        .distinct()
    )
    features = [
        col("active_days"),
        log("active_days"),
        log1p("latest_days"),
        col("days_since_last"),
        col("days_since_first"),
    ]
    risk = fit_classifier(
        _snapshot(active_dates, training_date), col("churned"), features
    )
    users = _snapshot(active_dates, as_of_date)
    return users.select(
        "user_id", "active_days", "last_active", "churned", risk.alias("risk")
    )
