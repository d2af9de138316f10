"""User journey analytics: sessionization, ordered funnels, event transitions and path analysis."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnull,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from footfall.functions import utc
from footfall.functions.documents import evaluate_once
from footfall.functions.measures import is_filled, is_type, safe_divide, sum_or_zero
from footfall.operators.joins import SaltedRows, join_on
from footfall.operators.ranking import exact_median
from footfall.operators.skew import find_hot_keys
from footfall.operators.timeline import sessionize_intervals, with_range_sums
from footfall.operators.walks import with_exit_edges
from footfall.operators.windows import SLICE, SlicedWindow
from footfall.schema import ADD_TO_CART, EVENT_TYPES, FUNNEL_STEPS, PURCHASE
from footfall.session import create_literal_df, materialize, materialize_with_metrics

VISIT_GAP = timedelta(minutes=30)

# Journeys with more steps than this are only built in full if they could rank in the top N.
LONG_JOURNEY_THRESHOLD = 10_000

_FUNNEL_SESSION_KEYS = ("session_id", "user_id")


def visit_spans(events: DataFrame, gap: timedelta, *aggregations: Column) -> DataFrame:
    """Aggregate events by user and `period`, a `gap`-sized bucket whose events share one visit."""
    period = utc.period_number("timestamp", gap).alias("period")
    start = F.min("timestamp").alias("visit_start")
    end = F.max("timestamp").alias("last_event")
    valid_events = events.dropna(subset=["user_id", "timestamp"])
    return valid_events.groupBy("user_id", period).agg(start, end, *aggregations)


def sessionize(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Add `visit_number` and `visit_start` per user; inactivity over `gap` starts a new visit."""
    spans = sessionize_intervals(
        visit_spans(events, gap), ["user_id"], "visit_start", "last_event", gap
    )
    visits = spans.select(
        "user_id",
        "period",
        col("chain_number").alias("visit_number"),
        col("chain_start").alias("visit_start"),
    )
    valid_events = events.dropna(subset=["user_id", "timestamp"])
    bucketed_events = valid_events.withColumn(
        "period", utc.period_number("timestamp", gap)
    )
    return join_on(bucketed_events, visits, ["user_id", "period"]).drop("period")


def _step_times(steps: DataFrame) -> DataFrame:
    """Return the time each non-skewed session reached each funnel step, one column per step."""
    first_step, *later_steps = FUNNEL_STEPS
    timestamps = {step: when(is_type(step), col("timestamp")) for step in FUNNEL_STEPS}
    sessions = steps.groupBy(*_FUNNEL_SESSION_KEYS).agg(
        F.min(timestamps[first_step]).alias(first_step),
        *[collect_list(timestamps[step]).alias(step) for step in later_steps],
    )

    def first_timestamp_after(step: str, prev_step: str) -> Column:
        return array_min(F.filter(step, lambda ts: ts > col(prev_step)))

    for prev_step, step in pairwise(FUNNEL_STEPS):
        sessions = sessions.withColumn(
            step, evaluate_once(first_timestamp_after(step, prev_step))
        )
    return sessions


def _skewed_step_times(steps: DataFrame) -> DataFrame:
    """Compute step times for sessions too large for `collect_list`, one salted join per step."""
    salted = SaltedRows(materialize(steps.distinct()), _FUNNEL_SESSION_KEYS)
    first_step, *_ = FUNNEL_STEPS
    first_step_groups = salted.rows.filter(is_type(first_step)).groupBy(
        *_FUNNEL_SESSION_KEYS
    )
    sessions = first_step_groups.agg(F.min("timestamp").alias(first_step))
    for prev_step, step in pairwise(FUNNEL_STEPS):
        step_ts = when(
            is_type(step) & (col("timestamp") > col(prev_step)), col("timestamp")
        )
        sessions = (
            salted.join(sessions)
            .groupBy(*sessions.columns)
            .agg(F.min(step_ts).alias(step))
        )
    return sessions


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Compute session counts, conversion rates and median times between ordered funnel steps.

    A step is reached at the first event of its type strictly after the previous step.
    """
    steps = (
        events.filter(is_type(*FUNNEL_STEPS))
        .dropna(subset=["session_id", "timestamp"])
        .select(*_FUNNEL_SESSION_KEYS, "event_type", "timestamp")
    )
    is_hot = find_hot_keys(steps, _FUNNEL_SESSION_KEYS)
    if is_hot is None:
        step_times = _step_times(steps)
    else:
        step_times = _step_times(steps.filter(~is_hot)).union(
            _skewed_step_times(steps.filter(is_hot))
        )
    count_exprs = {step: count(step) for step in FUNNEL_STEPS}
    step_times, counts = materialize_with_metrics(
        step_times.select(*FUNNEL_STEPS), **count_exprs
    )

    prev_steps = {step: prev for prev, step in pairwise(FUNNEL_STEPS)}
    rates = {
        step: counts[step] / counts[prev]
        for step, prev in prev_steps.items()
        if counts[prev]
    }
    funnel = create_literal_df(
        events.sparkSession,
        [
            (n, step, counts[step], rates.get(step))
            for n, step in enumerate(FUNNEL_STEPS, 1)
        ],
        "step int, event_type string, sessions bigint, share_of_previous double",
    )
    durations = step_times.select(
        *[
            utc.seconds_between(prev, step).alias(step)
            for step, prev in prev_steps.items()
        ]
    )
    durations = durations.unpivot([], durations.columns, "event_type", "seconds")
    step_medians = exact_median(durations, ["event_type"], "seconds", "median_seconds")
    funnel_with_medians = funnel.join(broadcast(step_medians), "event_type", "left")
    return funnel_with_medians.select(*funnel.columns, "median_seconds")


def _session_steps(events: DataFrame) -> DataFrame:
    """Filter to events with a session ID, a timestamp and a known event type."""
    return events.filter(is_filled("session_id") & is_type(*EVENT_TYPES)).dropna(
        subset="timestamp"
    )


def transitions(events: DataFrame) -> DataFrame:
    """Compute event transition counts, probabilities and mean times, with start and end states."""
    order_cols = ["timestamp", "event_type"]
    steps = _session_steps(events).select("session_id", *order_cols)
    lagged_steps = SlicedWindow.over_time(steps, ["session_id"], order_cols).scan(
        steps.distinct(), previous={"before": struct(*order_cols)}
    )
    edges = lagged_steps.groupBy(
        coalesce("before.event_type", lit("start")).alias("source"),
        col("event_type").alias("target"),
    ).agg(
        count("*").alias("weight"),
        avg(utc.seconds_between("before.timestamp", "timestamp")).alias("mean_seconds"),
    )
    return with_exit_edges(edges, "end").select(
        col("source").alias("from_type"),
        col("target").alias("to_type"),
        col("weight").alias("transitions"),
        safe_divide("weight", F.sum("weight").over(Window.partitionBy("source"))).alias(
            "probability"
        ),
        "mean_seconds",
    )


def entry_points(events: DataFrame) -> DataFrame:
    """Aggregate session metrics by the type, campaign and device of each session's first event.

    Events of all types are included, and null timestamps sort last when picking the first event.
    A session is a bounce if it has fewer than two distinct timestamps.
    """
    entry_cols = ["event_type", "ad_campaign_id", "device_type"]
    session_events = events.filter(is_filled("session_id"))
    sessions = session_events.groupBy("session_id").agg(
        F.min(struct(isnull("timestamp"), "timestamp", *entry_cols)).alias("opening"),
        utc.seconds_between(F.min("timestamp"), F.max("timestamp")).alias("seconds"),
        bool_or(is_type(PURCHASE)).alias("purchased"),
        F.sum("revenue").alias("revenue"),
    )
    return sessions.groupBy(*[f"opening.{name}" for name in entry_cols]).agg(
        count("*").alias("sessions"),
        safe_divide(count_if(zeroifnull("seconds") == 0), count("*")).alias(
            "bounce_rate"
        ),
        safe_divide(count_if("purchased"), count("*")).alias("purchase_rate"),
        avg("seconds").alias("mean_seconds"),
        F.sum("revenue").alias("revenue"),
    )


def _ordered_path(step: Column, order_col: str) -> Column:
    """Aggregate non-null steps into a '>'-delimited path sorted by `order_col`; null if empty."""
    sortable_step = when(step.isNotNull(), struct(order_col, step.alias("step")))
    return nullif(
        array_join(sort_array(collect_list(sortable_step))["step"], ">"), lit("")
    )


def _top_journeys(fragments: DataFrame, top_n: int) -> DataFrame:
    """Concatenate each session's fragments and return the top N journeys by session count."""
    revenue = F.sum("revenue").alias("revenue")
    return (
        fragments.groupBy("session_id")
        .agg(_ordered_path(col("fragment"), SLICE).alias("journey"), revenue)
        .groupBy("journey")
        .agg(count("*").alias("sessions"), revenue)
        .orderBy(desc("sessions"), "journey")
        .limit(top_n)
    )


def _journey_fragments(events: DataFrame) -> DataFrame:
    """Return the path fragment, step count and revenue for each session and slice.

    A step that spans slices belongs to the slice where it starts.
    """
    order_cols = ["timestamp", "event_type"]
    revenue = F.sum("revenue").alias("revenue")
    steps = _session_steps(events)
    lagged_steps = SlicedWindow.over_time(steps, ["session_id"], order_cols).scan(
        steps.groupBy("session_id", *order_cols).agg(revenue),
        previous={"type_before": col("event_type")},
    )
    new_step = nullif("event_type", "type_before")
    return lagged_steps.groupBy("session_id", SLICE).agg(
        _ordered_path(new_step, "timestamp").alias("fragment"),
        count(new_step).alias("steps"),
        revenue,
    )


def top_journeys(
    events: DataFrame, top_n: int = 50, long_threshold: int = LONG_JOURNEY_THRESHOLD
) -> DataFrame:
    """Return the most common session paths, collapsing consecutive events of the same type.

    Paths are built from fragments. For sessions over `long_threshold` steps, the full path is only
    built and ranked if enough sessions have the same length for it to reach the top N.
    """
    fragments = materialize(_journey_fragments(events))
    is_long = col("length") > long_threshold
    sessions, session_metrics = materialize_with_metrics(
        fragments.groupBy("session_id").agg(F.sum("steps").alias("length")),
        long=count_if(is_long),
    )
    if session_metrics["long"]:
        long_sessions = sessions.filter(is_long)
        top_paths, top_metrics = materialize_with_metrics(
            _top_journeys(
                join_on(fragments, long_sessions, ["session_id"], "anti"), top_n
            ),
            fewest=F.min("sessions"),
        )
        min_sessions = top_metrics["fewest"] if top_metrics["rows"] == top_n else 1
        lengths = (
            long_sessions.groupBy("length").count().filter(col("count") >= min_sessions)
        )
        candidates = join_on(
            fragments, long_sessions.join(lengths, "length"), ["session_id"], "semi"
        )
        top_paths = top_paths.unionByName(_top_journeys(candidates, top_n))
    else:
        top_paths = _top_journeys(fragments, top_n)

    entries = sort_array(collect_list(struct((-col("sessions")).alias("place"), "*")))
    return (
        top_paths.agg(F.slice(entries, 1, top_n).alias("entries"))
        .select(posexplode("entries").alias("place", "entry"))
        .select(
            "entry.journey",
            (col("place") + 1).alias("rank"),
            "entry.sessions",
            safe_divide("entry.sessions", lit(session_metrics["rows"])).alias("share"),
            "entry.revenue",
        )
    )


def cart_abandonment(
    events: DataFrame, recovery_window: timedelta = utc.WEEK
) -> DataFrame:
    """Count bought, recovered and abandoned cart items per product, and sum the abandoned value.

    An item is bought if it is purchased in the same session, at or after being added to the cart.
    Otherwise, it is recovered if the user purchases it in any session within `recovery_window`.
    """
    item_keys = ["user_id", "session_id", "product_id"]
    cart_events = events.filter(is_type(ADD_TO_CART, PURCHASE)).dropna(
        subset=[*item_keys, "timestamp"]
    )
    first_added_at = F.min(when(is_type(ADD_TO_CART), col("timestamp")))
    last_purchased_at = F.max(when(is_type(PURCHASE), col("timestamp")))
    items = cart_events.groupBy(*item_keys).agg(
        F.max(when(is_type(ADD_TO_CART), col("price"))).alias("value"),
        (last_purchased_at >= first_added_at).eqNullSafe(True).alias("is_bought"),
        first_added_at.alias("timestamp"),
    )
    items_with_counts = with_range_sums(
        materialize(items.dropna(subset="timestamp")),
        cart_events.filter(is_type(PURCHASE)),
        ["user_id", "product_id"],
        {"later_purchases": lit(1)},
        after=recovery_window,
    )
    is_bought = col("is_bought")
    has_later_purchase = col("later_purchases") > 0
    is_abandoned = ~is_bought & ~has_later_purchase
    return items_with_counts.groupBy("product_id").agg(
        count("*").alias("cart_items"),
        count_if(is_bought).alias("bought"),
        count_if(~is_bought & has_later_purchase).alias("recovered"),
        count_if(is_abandoned).alias("abandoned"),
        sum_or_zero(when(is_abandoned, col("value"))).alias("abandoned_value"),
        safe_divide(count_if(is_abandoned), count("*")).alias("abandonment_rate"),
    )
