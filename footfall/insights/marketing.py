"""Ad campaign analytics: attribution, frequency response, audience overlap and click bursts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    min_by,
    struct,
    when,
    zeroifnull,
)

from footfall.functions import utc
from footfall.functions.measures import is_type, safe_divide, sum_or_zero
from footfall.operators.cooccurrence import count_cooccurrences
from footfall.operators.joins import join_on, union_by_name
from footfall.operators.timeline import lookup_as_of, with_range_sums
from footfall.operators.walks import compute_removal_probabilities, with_exit_edges
from footfall.operators.windows import SlicedWindow
from footfall.schema import AD_CLICK, PURCHASE
from footfall.session import materialize

LOOKBACK = utc.WEEK

# Revenue shares are scaled by a power of this value before they are summed.
_UNIT_STEP = 1e12

_TIMELINE_COLUMNS = ["user_id", "timestamp"]


def _clicks(events: DataFrame) -> DataFrame:
    """Return ad clicks with a non-null user ID and timestamp. The campaign ID may be null."""
    clicks = events.filter(is_type(AD_CLICK)).dropna(subset=_TIMELINE_COLUMNS)
    return clicks.select(*_TIMELINE_COLUMNS, "ad_campaign_id")


def last_click_attribution(
    events: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Attribute each purchase to the campaign of the user's last click in the lookback window."""
    purchases = events.filter(is_type(PURCHASE)).select(
        "event_id", *_TIMELINE_COLUMNS, "revenue"
    )
    last_clicks = lookup_as_of(
        purchases.dropna(subset=_TIMELINE_COLUMNS),
        _clicks(events).dropna(),
        ["user_id"],
        struct("timestamp", "ad_campaign_id"),
        "click",
    )
    credits = last_clicks.filter(
        col("click.timestamp") >= utc.shift_timestamp("timestamp", -lookback)
    ).select(
        *_TIMELINE_COLUMNS,
        col("click.ad_campaign_id").alias("credited_campaign"),
        col("click.timestamp").alias("clicked_at"),
    )
    return join_on(purchases, credits, _TIMELINE_COLUMNS, "left")


def linear_attribution(events: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Split each purchase equally across the user's clicks within `lookback` and sum by campaign.

    Purchases without a click are attributed to the null campaign. Two passes avoid a pairwise join
    of clicks and purchases: one counts the clicks before each purchase, and the other sums the
    credit after each click.
    """
    clicks = materialize(_clicks(events).dropna().distinct())
    purchases = materialize(
        events.filter(is_type(PURCHASE))
        .groupBy(*_TIMELINE_COLUMNS)
        .agg(
            count("*").cast("double").alias("bought"),
            sum_or_zero("revenue").alias("paid"),
        )
    )
    timestamped = purchases.dropna(subset="timestamp")
    click_counts = materialize(
        with_range_sums(timestamped, clicks, ["user_id"], {"clicks": lit(1)}, lookback)
    )

    def divide_by_clicks(amount: Column) -> Column:
        return safe_divide(amount, "clicks").try_cast("decimal(38, 18)")

    # Use decimals so running sums cancel exactly, scaling each amount by magnitude so that it fits.
    scale = F.pow(_UNIT_STEP, greatest(floor(log(_UNIT_STEP, F.abs("paid"))), lit(0)))
    has_clicks = col("clicks") > 0
    keys = ["user_id", "unit"]
    attributable = click_counts.filter(has_clicks).withColumn("unit", scale)
    scaled_share = divide_by_clicks(col("paid") / col("unit"))
    share_exprs = {
        "bought": divide_by_clicks(col("bought")),
        "paid": scaled_share,
        "not_numbers": scaled_share.isNull().cast("int"),
    }
    candidate_clicks = join_on(
        clicks, attributable.select(*keys).distinct(), ["user_id"]
    )
    click_credits = with_range_sums(
        candidate_clicks, attributable, keys, share_exprs, after=lookback
    )
    unscaled_revenue = col("paid").cast("double") * col("unit")
    revenue = when(col("not_numbers") > 0, float("nan")).otherwise(unscaled_revenue)
    credits = [
        click_credits.filter(col("bought") > 0).withColumn("paid", revenue),
        click_counts.filter(~has_clicks),
        purchases.filter(col("timestamp").isNull()),
    ]
    return (
        union_by_name(credits)
        .groupBy("ad_campaign_id")
        .agg(
            F.sum("bought").alias("credited_purchases"),
            F.sum("paid").alias("credited_revenue"),
        )
    )


def markov_attribution(events: DataFrame) -> DataFrame:
    """Compute each campaign's removal effect: the relative drop in conversion probability.

    Each sequence of consecutive clicks by a user is a journey from the start state, through its
    campaigns, to conversion or exit. The transitions form a first-order Markov chain.
    """
    start = "start"
    conversion = "bought"
    exit_state = "lost"
    campaign_state = concat(lit("campaign "), "ad_campaign_id")
    purchases = events.filter(is_type(PURCHASE)).select(*_TIMELINE_COLUMNS).dropna()
    touchpoints = union_by_name([_clicks(events).dropna(), purchases])
    is_purchase = col("ad_campaign_id").isNull()
    order_cols = ["timestamp", "is_purchase", "ad_campaign_id"]
    user_window = SlicedWindow.over_time(touchpoints, ["user_id"], order_cols)
    steps = materialize(
        user_window.scan(
            touchpoints.distinct().withColumn("is_purchase", is_purchase),
            previous={"source": coalesce(campaign_state, lit(start))},
            running={"journey": is_purchase.cast("int")},
        ).select("user_id", "journey", "ad_campaign_id", "source")
    )
    transitions = (
        steps.select(
            coalesce("source", lit(start)), coalesce(campaign_state, lit(conversion))
        )
        .toDF("source", "target")
        .filter((col("source") != start) | (col("target") != conversion))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    edges = materialize(
        with_exit_edges(transitions, exit_state).filter(col("source") != conversion)
    )
    campaigns = (
        steps.filter(~is_purchase)
        .groupBy("ad_campaign_id")
        .agg(count_distinct("user_id", "journey").alias("journeys"))
        .withColumn("state", campaign_state)
    )
    probabilities = campaigns.join(
        compute_removal_probabilities(edges, start, conversion), "state"
    ).drop("state")
    return probabilities.withColumn(
        "removal_effect", 1 - safe_divide("chance_without", "base_chance")
    )


def frequency_response(events: DataFrame) -> DataFrame:
    """Aggregate purchases by campaign exposure frequency to identify diminishing returns.

    Frequency is the number of dates on which a user had a non-purchase event for the campaign.
    Users are bucketed by frequency (1, 2-3, 4-7, ...), with `least_days` as the lower bound.
    All purchases at or after the first exposure count, regardless of their campaign ID.
    """
    valid_events = events.dropna(subset=_TIMELINE_COLUMNS)
    exposures = materialize(
        valid_events.filter(
            isnotnull("ad_campaign_id") & ~col("event_type").eqNullSafe(PURCHASE)
        )
        .groupBy("ad_campaign_id", "user_id")
        .agg(
            count_distinct(utc.date_of()).alias("days"),
            F.min("timestamp").alias("timestamp"),
        )
    )
    purchases = valid_events.filter(is_type(PURCHASE))
    total_counts = purchases.groupBy("user_id").agg(count("*").alias("ever"))
    pre_exposure_counts = with_range_sums(
        exposures,
        purchases,
        ["user_id"],
        {"earlier": lit(1)},
        before=None,
        after=-utc.MICROSECOND,
    )
    frequency_bucket = (
        F.pow(2, length(F.bin("days")) - 1).cast("int").alias("least_days")
    )
    return (
        join_on(pre_exposure_counts, total_counts, ["user_id"], "left")
        .withColumn("bought", zeroifnull("ever") - col("earlier"))
        .groupBy("ad_campaign_id", frequency_bucket)
        .agg(
            count("*").alias("users"),
            count_if(col("bought") > 0).alias("buyers"),
            F.sum("bought").alias("purchases"),
            safe_divide(F.sum("bought"), F.sum("days")).alias(
                "purchases_per_day_reached"
            ),
        )
    )


def audience_overlap(events: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return campaign pairs with overlapping audiences and their Jaccard similarity."""
    exposures = events.select(
        col("user_id").alias("group"), col("ad_campaign_id").alias("item")
    )
    memberships = materialize(exposures.dropna().distinct())
    audience_sizes = memberships.groupBy("item").count()
    pairs = count_cooccurrences(memberships, min_shared).filter(
        col("item") < col("partner")
    )
    pairs = join_on(pairs, audience_sizes.toDF("item", "users_a"), ["item"])
    pairs = join_on(pairs, audience_sizes.toDF("partner", "users_b"), ["partner"])
    return pairs.select(
        col("item").alias("campaign_a"),
        col("partner").alias("campaign_b"),
        "users_a",
        "users_b",
        col("shared").alias("shared_users"),
        safe_divide("shared", col("users_a") + col("users_b") - col("shared")).alias(
            "jaccard"
        ),
    )


def click_bursts(
    events: DataFrame, window: timedelta = timedelta(seconds=60), min_clicks: int = 10
) -> DataFrame:
    """Find users with `min_clicks` or more distinct ad clicks in under `window`, and their peak."""
    click_counts = materialize(
        _clicks(events)
        .distinct()
        .groupBy(*_TIMELINE_COLUMNS)
        .agg(count("*").alias("clicks"))
    )
    clicks = col("clicks")
    burst_size = col("size")
    return (
        with_range_sums(
            click_counts,
            click_counts,
            ["user_id"],
            {"size": clicks},
            window - utc.MICROSECOND,
        )
        .groupBy("user_id")
        .agg(
            F.sum(clicks).alias("clicks"),
            F.sum(when(burst_size >= min_clicks, clicks)).alias("burst_clicks"),
            F.max(burst_size).alias("peak_size"),
            min_by("timestamp", struct(-burst_size, "timestamp")).alias("peak_at"),
        )
        .filter(col("peak_size") >= min_clicks)
    )
