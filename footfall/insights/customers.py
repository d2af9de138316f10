"""Customer analytics: retention, customer value and identity resolution."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    map_from_entries,
    posexplode,
    product,
    row_number,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from footfall.functions import utc
from footfall.functions.measures import (
    is_filled,
    is_type,
    safe_divide,
    sum_or_zero,
    value_segment,
)
from footfall.operators.components import connected_components
from footfall.operators.joins import join_on, union_by_name
from footfall.operators.ranking import top_per_group, compute_rank_counts
from footfall.schema import PURCHASE
from footfall.session import materialize

ACTIVE_USER_DAYS = (1, 7, 30)
RFM_GRADES = 5


def _filter_known_users(
    events: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    return events.filter(
        col("user_id").isNotNull() & utc.on_dates(start_date, end_date)
    )


def cohort_retention(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute weekly retention and revenue for user cohorts defined by first active week."""
    weekly_activity = (
        _filter_known_users(events, start_date, end_date)
        .groupBy("user_id", utc.week_of().alias("week"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("number"),
        )
        .agg(
            struct(count("*").alias("users"), F.sum("revenue").alias("revenue")).alias(
                "week"
            )
        )
    )
    cohorts = weekly_activity.groupBy("cohort_week").agg(
        map_from_entries(collect_list(struct("number", "week"))).alias("weeks")
    )
    max_week = (datediff(lit(end_date), "cohort_week") / 7).cast("int")
    week_stats = col("weeks")[col("week_number")]
    cohort_size = col("weeks")[0]["users"]
    return cohorts.withColumn(
        "week_number", explode(sequence(lit(0), max_week))
    ).select(
        "cohort_week",
        "week_number",
        cohort_size.alias("cohort_users"),
        zeroifnull(week_stats["users"]).alias("active_users"),
        safe_divide(zeroifnull(week_stats["users"]), cohort_size).alias("retention"),
        zeroifnull(week_stats["revenue"]).alias("revenue"),
    )


def rolling_active_users(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users, plus new users, for every date.

    A visit makes a user active for the length of the rolling window, but only contributes dates
    their previous visit does not cover. Aggregating by date and gap since the previous visit is
    therefore sufficient, and avoids exploding each user across every date in the window.
    """
    max_window_days = max(ACTIVE_USER_DAYS)
    previous_date = lag("date").over(Window.partitionBy("user_id").orderBy("date"))
    exploded_counts = (
        _filter_known_users(events, start_date, end_date)
        .select("user_id", utc.date_of().alias("date"))
        .distinct()
        .withColumn("pause", datediff("date", previous_date))
        .groupBy("date", "pause")
        .agg(count("*").alias("users"))
        .withColumn("age", explode(sequence(lit(0), lit(max_window_days - 1))))
        .withColumn("date", date_add("date", "age"))
        .filter(col("date") <= end_date)
    )
    date_spine = explode(utc.dates_between(start_date, end_date)).alias("date")
    age, gap = col("age"), col("pause")

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("users")).otherwise(0))

    active_counts = [
        count_users_if((age < days) & (gap.isNull() | (age + gap >= days))).alias(
            f"users_{days}d"
        )
        for days in ACTIVE_USER_DAYS
    ]
    return (
        union_by_name(
            [exploded_counts, events.sparkSession.range(1).select(date_spine)]
        )
        .groupBy("date")
        .agg(
            *active_counts, count_users_if(gap.isNull() & (age == 0)).alias("new_users")
        )
        .withColumn("stickiness", safe_divide("users_1d", f"users_{max_window_days}d"))
    )


def rfm_scores(events: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value by percentile rank.

    Exact ranks are computed over distinct values only and reduced to a minimum threshold per
    score, which avoids sorting or joining the buyers.
    """
    buyers = materialize(
        _filter_known_users(events, None, as_of)
        .filter(is_type(PURCHASE))
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), F.max(utc.date_of())).alias("recency_days"),
            count("*").alias("frequency"),
            F.round(sum_or_zero("revenue"), 2).alias("monetary"),
        )
    )
    metrics = {
        "r_score": -col("recency_days").cast("double"),
        "f_score": col("frequency").cast("double"),
        "m_score": col("monetary"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quintile = 1 + call_function(
        "div", col("rows_below") * RFM_GRADES, col("rows_in_group")
    )
    thresholds = (
        compute_rank_counts(unpivoted, ["score"], "merit")
        .groupBy("score", quintile.alias("grade"))
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def assign_score(score_col: str) -> Column:
        bins = sorted((t.grade, t.lowest) for t in thresholds if t.score == score_col)
        cases = [
            when(metrics[score_col] >= cutoff, score)
            for score, cutoff in reversed(bins)
        ]
        return coalesce(*cases, lit(1))

    return buyers.withColumns(
        {score_col: assign_score(score_col) for score_col in metrics}
    )


def segment_migration(
    events: DataFrame, as_of: date, lookback_days: int = 30
) -> DataFrame:
    """Count user transitions between value segments over the last `lookback_days` days."""
    is_prior = col("timestamp") < utc.midnight(as_of - timedelta(days=lookback_days))
    prior_segment = value_segment(F.sum(when(is_prior, col("revenue"))))
    share = safe_divide(
        "users", F.sum("users").over(Window.partitionBy("from_segment"))
    )
    return (
        _filter_known_users(events, None, as_of)
        .groupBy("user_id")
        .agg(
            when(bool_or(is_prior), prior_segment)
            .otherwise("New")
            .alias("from_segment"),
            value_segment(F.sum("revenue")).alias("to_segment"),
            F.sum(when(~is_prior, col("revenue"))).alias("added"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("users"), sum_or_zero("added").alias("added_revenue"))
        .select(
            "from_segment", "to_segment", "users", share.alias("share"), "added_revenue"
        )
    )


def repeat_purchases(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute a Kaplan-Meier curve of time to repeat purchase, by first purchase category.

    Returns one row per `days` value at which a first repeat purchase occurred. A buyer is at risk
    (`waiting`) until then or until censored at `end_date`, so recent buyers only count while
    observed and do not bias `repeat_share` downward.
    """
    by_date = Window.partitionBy("user_id").orderBy("date")
    by_days = Window.partitionBy("category").orderBy("days")
    at_risk = F.sum("buyers").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    survival_prob = product(1 - col("repeaters") / col("waiting")).over(by_days)
    return (
        _filter_known_users(events, start_date, end_date)
        .filter(is_type(PURCHASE))
        .groupBy("user_id", utc.date_of().alias("date"))
        .agg(F.min(struct("timestamp", "category"))["category"].alias("category"))
        .withColumns(
            {"place": row_number().over(by_date), "next": lead("date").over(by_date)}
        )
        .filter(col("place") == 1)
        .groupBy(
            "category", datediff(coalesce("next", lit(end_date)), "date").alias("days")
        )
        .agg(count("*").alias("buyers"), count("next").alias("repeaters"))
        .select("category", "days", at_risk.alias("waiting"), "repeaters")
        .withColumn("repeat_share", 1 - survival_prob)
        .filter(col("repeaters") > 0)
    )


def identity_groups(events: DataFrame, max_users: int = 5) -> DataFrame:
    """Group users into connected components linked by shared sessions or IP addresses.

    A session or IP address with more than `max_users` users is treated as a gateway or bad data
    and creates no edges. Detecting this only requires collecting `max_users + 1` users for each.
    """
    user_events = events.filter(is_filled("user_id"))
    identifiers = posexplode(array("session_id", "location.ip_address")).alias(
        "kind", "value"
    )
    id_pairs = (
        user_events.select("user_id", identifiers).filter(is_filled("value")).distinct()
    )
    edges = (
        top_per_group(id_pairs, ["kind", "value"], ["user_id"], max_users + 1)
        .groupBy("kind", "value")
        .agg(collect_list("user_id").alias("users"))
        .filter(size("users").between(2, max_users))
        .select(array_min("users").alias("first_user"), explode("users").alias("user"))
    )
    components = connected_components(edges).toDF("user_id", "component")
    members = materialize(
        user_events.groupBy("user_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(components, "user_id", "left")
        .select(
            "user_id", coalesce("component", "user_id").alias("group_id"), "revenue"
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("revenue").alias("group_revenue")
    )
    return join_on(members.drop("revenue"), groups, ["group_id"])
