"""Product analytics: co-views, market basket analysis, trending products and PageRank."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count,
    count_if,
    desc,
    lit,
    size,
    zeroifnull,
)

from footfall.functions import utc
from footfall.functions.measures import is_filled, is_type, safe_divide
from footfall.operators.cooccurrence import count_cooccurrences
from footfall.operators.itemsets import frequent_itemsets
from footfall.operators.joins import join_on, union_by_name
from footfall.operators.pagerank import page_rank
from footfall.operators.ranking import top_per_group
from footfall.operators.windows import SlicedWindow
from footfall.schema import ADD_TO_CART, PAGE_VIEW, PURCHASE
from footfall.session import materialize


def _filter_session_events(events: DataFrame, *event_types: str) -> DataFrame:
    return events.filter(is_type(*event_types) & is_filled("session_id")).dropna(
        subset="product_id"
    )


def _session_products(events: DataFrame, *event_types: str) -> tuple[DataFrame, int]:
    """Return distinct session-product pairs as (`group`, `item`) rows, and the session count."""
    pairs = _filter_session_events(events, *event_types).select(
        "session_id", "product_id"
    )
    memberships = materialize(pairs.distinct().toDF("group", "item"))
    return memberships, memberships.select("group").distinct().count()


def viewed_together(
    events: DataFrame, top_n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return the top N products viewed in a session with each product, with confidence and lift."""
    memberships, num_sessions = _session_products(events, PAGE_VIEW)
    session_counts = memberships.groupBy("item").count()
    pairs = count_cooccurrences(memberships, min_shared, best=top_n)
    pairs = join_on(pairs, session_counts.toDF("item", "own_sessions"), ["item"])
    pairs = join_on(
        pairs, session_counts.toDF("partner", "partner_sessions"), ["partner"]
    )
    confidence = safe_divide("shared", "own_sessions")
    return pairs.select(
        col("item").alias("product_id"),
        col("partner").alias("other_product_id"),
        "rank",
        col("shared").alias("shared_sessions"),
        confidence.alias("confidence"),
        safe_divide(confidence * num_sessions, "partner_sessions").alias("lift"),
    )


def frequent_baskets(events: DataFrame, support_denominator: int = 2000) -> DataFrame:
    """Find frequent itemsets of products added to the cart or purchased in the same session.

    An itemset needs a support of at least 1 / `support_denominator` and at least two baskets.
    """
    memberships, num_baskets = _session_products(events, ADD_TO_CART, PURCHASE)
    return frequent_itemsets(
        memberships, max(2, math.ceil(num_baskets / support_denominator))
    ).select(
        array_join("items", "|").alias("products"),
        size("items").alias("set_size"),
        col("groups").alias("baskets"),
        safe_divide("groups", lit(num_baskets)).alias("support"),
    )


def trending(events: DataFrame, as_of: date, top_n: int = 5) -> DataFrame:
    """Return the top N products per category by week-over-week gain in distinct users."""
    keys = ["category", "product_id"]
    week_start = as_of - utc.WEEK + utc.DAY
    is_current_week = col("timestamp") >= utc.midnight(week_start)
    growing_products = (
        events.filter(utc.on_dates(week_start - utc.WEEK, as_of))
        .dropna(subset=[*keys, "user_id"])
        .groupBy(*keys, "user_id")
        .agg(
            bool_or(is_current_week).alias("now"),
            bool_or(~is_current_week).alias("before"),
        )
        .groupBy(*keys)
        .agg(
            count_if("now").alias("users_now"), count_if("before").alias("users_before")
        )
        .withColumn("gain", col("users_now") - col("users_before"))
        .filter(col("gain") > 0)
    )
    top_products = top_per_group(
        growing_products, ["category"], [desc("gain"), "product_id"], top_n
    )
    growth_pct = safe_divide(100 * col("gain"), "users_before").alias("growth_pct")
    return top_products.select(
        *keys, "rank", "users_now", "users_before", "gain", growth_pct
    )


def navigation_rank(events: DataFrame) -> DataFrame:
    """Score products by PageRank over transitions between product pages within a session."""
    order_cols = ["timestamp", "product_id"]
    views = (
        _filter_session_events(events, PAGE_VIEW)
        .select("session_id", *order_cols)
        .dropna()
    )
    transitions = materialize(
        SlicedWindow.over_time(views, ["session_id"], order_cols)
        .scan(views.distinct(), previous={"source": col("product_id")})
        .groupBy("source", col("product_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    nodes = transitions.select(col("target").alias("node"))
    edges = transitions.filter(col("source") != col("target"))
    metrics = [
        page_rank(nodes, edges).toDF("product_id", "score"),
        edges.select("target", "weight").toDF("product_id", "moves_in"),
        edges.select("source", "weight").toDF("product_id", "moves_out"),
    ]
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("moves_in", "moves_out", "score")
    ]
    return union_by_name(metrics).groupBy("product_id").agg(*sum_exprs)
