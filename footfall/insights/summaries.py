"""Compact event summaries: sketches, heavy hitters and deterministic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    shiftrightunsigned,
    struct,
    trunc,
    when,
    xxhash64,
)

from footfall.functions import utc
from footfall.functions.measures import is_filled

# 2^14 registers give a sketch of at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

TRAFFIC_KEYS = ("user_id", "product_id", "location.ip_address")


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of user IDs for each date."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS)
    return (
        events.dropna(subset=["user_id", "timestamp"])
        .groupBy(utc.date_of().alias("date"))
        .agg(count("*").alias("events"), sketch.alias("sketch"))
    )


def active_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to event counts and user estimates by day, week, month and overall."""
    periods = {
        "day": col("date"),
        "week": trunc("date", "week"),
        "month": trunc("date", "month"),
        "all": lit(None).cast("date"),
    }
    estimated_users = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.withColumns(periods)
        .unpivot(["events", "sketch"], list(periods), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(F.sum("events").alias("events"), estimated_users.alias("users"))
    )


def session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of session duration, event count and revenue by session start week.

    Revenue percentiles only include sessions with positive revenue.
    """
    revenue = F.round(F.sum("revenue"), 2)
    measures = {
        "seconds": utc.seconds_between(F.min("timestamp"), F.max("timestamp")),
        "events": count("*").cast("double"),
        "revenue": when(revenue > 0, revenue),
    }
    estimates = percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), estimates)
    return (
        events.filter(is_filled("session_id") & col("timestamp").isNotNull())
        .groupBy("session_id")
        .agg(
            utc.week_of(F.min("timestamp")).alias("week"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .unpivot("week", list(measures), "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy("week", "measure")
        .agg(count("*").alias("sessions"), by_percentile.alias("estimates"))
        .select("*", explode("estimates").alias("percentile", "estimate"))
        .select("week", "measure", "percentile", "sessions", "estimate")
    )


def heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = TRAFFIC_KEYS,
    support_denominator: int = 100,
) -> DataFrame:
    """Find values that account for at least 1 / `support_denominator` of a column's non-null rows.

    The first pass finds candidates using a fixed number of counters per task, with no false
    negatives. The second counts only those, so the long tail of rare values is never shuffled.
    """
    flat_df = events.select(
        *[col(name).alias(f"c{i}") for i, name in enumerate(columns)]
    )
    candidates = flat_df.stat.freqItems(
        flat_df.columns, support=1 / (2 * support_denominator)
    ).first()
    value_structs = [
        struct(
            lit(name).alias("column_name"),
            when(
                value.isin([v for v in frequent_values if v is not None]), value
            ).alias("value"),
            value.isNotNull().alias("is_given"),
        )
        for name, value, frequent_values in zip(
            columns, map(col, flat_df.columns), candidates
        )
    ]
    row_count = col("estimated_rows")
    return (
        flat_df.select(inline(array(*value_structs)))
        .groupBy("column_name", "value")
        .agg(count_if("is_given").alias("estimated_rows"))
        .withColumn(
            "total_rows", F.sum(row_count).over(Window.partitionBy("column_name"))
        )
        .filter(
            col("value").isNotNull()
            & (row_count * support_denominator >= col("total_rows"))
        )
    )


def sample_sessions(
    events: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a fraction of sessions and return all of their events.

    Sampling uses a hash of the session ID, so it is unaffected by row order or newly added data.
    """
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), "session_id"), 11) / float(
        1 << 53
    )
    return events.filter(is_filled("session_id") & (normalized_hash < fraction))
