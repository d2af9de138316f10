"""Session purchase propensity, using only features available at session start."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, log, posexplode, struct, when

from footfall.functions import utc
from footfall.functions.measures import is_filled, is_type
from footfall.models.classifier import fit_classifier
from footfall.operators.timeline import with_range_sums
from footfall.schema import ADD_TO_CART, PURCHASE
from footfall.session import materialize

_OPENING_FEATURES = ("event_type", "device_type", "category", "ad_campaign_id")

# Per-user rates are smoothed towards the prior rate with this pseudo-count of sessions.
_PRIOR_SESSIONS = 6
_PRIOR_RATE = 0.2


def sessions_with_history(events: DataFrame) -> DataFrame:
    """Return each session's first event and first purchase, with user history before its start."""

    def get_first_timestamp(event_type: str) -> Column:
        return F.min(when(is_type(event_type), col("timestamp")))

    sessions = materialize(
        events.filter(is_filled("session_id") & col("timestamp").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min(struct("timestamp", "user_id", *_OPENING_FEATURES)).alias("opening"),
            get_first_timestamp(ADD_TO_CART).alias("carted_at"),
            get_first_timestamp(PURCHASE).alias("purchased_at"),
        )
        .select("session_id", "opening.*", "carted_at", "purchased_at")
    )
    milestones = {
        "started": "timestamp",
        "carted": "carted_at",
        "purchased": "purchased_at",
    }
    exploded_milestones = posexplode(array(*milestones.values())).alias(
        "milestone", "timestamp"
    )
    counts = {
        f"sessions_{name}": (col("milestone") == index).cast("int")
        for index, name in enumerate(milestones)
    }
    funnel_events = sessions.select("user_id", exploded_milestones).dropna()
    return with_range_sums(
        sessions,
        funnel_events,
        ["user_id"],
        counts,
        before=None,
        after=-utc.MICROSECOND,
    )


def _historical_log_odds(milestone: str) -> Column:
    smoothed_count = col(f"sessions_{milestone}") + _PRIOR_SESSIONS * _PRIOR_RATE
    return log(
        smoothed_count / (col("sessions_started") + _PRIOR_SESSIONS - smoothed_count)
    )


def purchase_propensity(events: DataFrame, cutoff_date: date) -> DataFrame:
    """Score sessions starting on or after `cutoff_date`, training only on earlier data."""
    cutoff = utc.midnight(cutoff_date)
    sessions = materialize(sessions_with_history(events))
    history_features = [
        _historical_log_odds("purchased"),
        _historical_log_odds("carted"),
        _PRIOR_SESSIONS / (col("sessions_started") + _PRIOR_SESSIONS),
    ]
    is_training = col("timestamp") < cutoff
    label = (col("purchased_at") < cutoff).eqNullSafe(True)
    probability = fit_classifier(
        sessions.filter(is_training), label, history_features, _OPENING_FEATURES
    )
    starts_with_purchase = col("purchased_at") == col("timestamp")
    return sessions.filter(~is_training).select(
        "session_id",
        col("timestamp").alias("started_at"),
        col("purchased_at").isNotNull().cast("int").alias("purchased"),
        when(starts_with_purchase, 1.0).otherwise(probability).alias("score"),
    )
