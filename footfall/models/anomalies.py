"""Session anomaly detection based on empirical tail probabilities.

A feature's tail probability is the fraction of sessions with an equal or higher value. A session's
score is the sum of its negative log tail probabilities, following ECOD outlier detection
(Li et al., TKDE 2022). The method is unsupervised and reports the top contributing feature.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions import utc
from footfall.functions.literals import double_array
from footfall.functions.measures import count_type, is_filled, is_type, nan_to_null
from footfall.schema import AD_CLICK, PURCHASE
from footfall.session import materialize

# Features are binned on a log scale, so the model has a fixed size.
_BINS_PER_DOUBLING = 4
_DOUBLINGS = 64

_EXPECTED_FIELDS = ("event_id", "timestamp", "event_type", "device_type")


def _feature_aggregates() -> dict[str, Column]:
    """Return non-negative session aggregates for which higher values are more anomalous."""
    event_count = F.count("*")
    duration_seconds = zeroifnull(
        utc.seconds_between(F.min("timestamp"), F.max("timestamp"))
    )

    def has_changed(name: str) -> Column:
        value_hash = when(col(name).isNotNull(), xxhash64(name))
        return (F.min(value_hash) != F.max(value_hash)).eqNullSafe(True).cast("int")

    return {
        "events": event_count,
        "seconds": duration_seconds,
        "events_per_minute": event_count * 60 / (duration_seconds + 60),
        "ad_clicks": count_type(AD_CLICK),
        "purchases": count_type(PURCHASE),
        "turnover": zeroifnull(F.sum(F.abs(nan_to_null("revenue")))),
        "stray_revenue": count_if(~is_type(PURCHASE) & (col("revenue") != 0)),
        "missing_fields": sum(event_count - F.count(name) for name in _EXPECTED_FIELDS),
        "identity_changes": sum(
            map(has_changed, ("user_id", "device_type", "location.ip_address"))
        ),
    }


def _session_features(events: DataFrame) -> DataFrame:
    """Compute session start times and features, counting duplicates separately on two columns."""
    valid = events.filter(is_filled("session_id"))
    features = [feature.alias(name) for name, feature in _feature_aggregates().items()]
    sessions = valid.groupBy("session_id").agg(
        F.min("timestamp").alias("started_at"), *features
    )
    duplicate_count = F.count("event_id") - count_distinct("event_id")
    duplicates = valid.groupBy("session_id").agg(
        duplicate_count.alias("repeated_events")
    )
    return sessions.join(duplicates, "session_id")


def _feature_bin(trait: str) -> Column:
    log_value = least(log2(col(trait) + 1), lit(_DOUBLINGS - 1))
    return floor(log_value * _BINS_PER_DOUBLING).cast("int")


def session_anomaly_scores(events: DataFrame) -> DataFrame:
    """Return each session's features, `score` and top contributing feature (`main_reason`)."""
    sessions = materialize(_session_features(events))
    features = sessions.drop("session_id", "started_at").columns
    bins = sessions.select(
        posexplode(array(*map(_feature_bin, features))).alias("trait", "grade")
    )
    histogram = np.zeros((len(features), _DOUBLINGS * _BINS_PER_DOUBLING))
    for feature_index, bin_index, count in (
        bins.groupBy("trait", "grade").count().collect()
    ):
        histogram[feature_index, bin_index] = count
    tail_counts = np.maximum(histogram[:, ::-1].cumsum(axis=1)[:, ::-1], 1)
    bin_scores = np.log(tail_counts[:, :1] / tail_counts)

    scores = {
        name: get(double_array(row), _feature_bin(name))
        for name, row in zip(features, bin_scores)
    }
    reasons = [struct(v.alias("part"), lit(n).alias("name")) for n, v in scores.items()]
    return sessions.select(
        "session_id",
        "started_at",
        sum(scores.values()).alias("score"),
        greatest(*reasons)["name"].alias("main_reason"),
        *features,
    )
