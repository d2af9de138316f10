"""Query entry points that run the user behaviour analyses on a dataset."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from footfall.insights import customers, journeys, marketing, products, summaries
from footfall.sinks.warehouse import Warehouse
from footfall.sources.dataset import AS_OF, FIRST_DAY, store_events


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to a visit using a 30-minute inactivity timeout."""
    events = store_events(spark, data_dir).select(
        "event_id", "user_id", "session_id", "timestamp"
    )
    return journeys.sessionize(events)


def funnel_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each of the four funnel steps in order."""
    return journeys.ordered_funnel(store_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between event types."""
    return journeys.transitions(store_events(spark, data_dir))


def session_entry_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounce rate, purchase rate and revenue by session entry point."""
    return journeys.entry_points(store_events(spark, data_dir))


def top_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common session paths."""
    return journeys.top_journeys(store_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bought, recovered and abandoned cart items per product."""
    return journeys.cart_abandonment(store_events(spark, data_dir))


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute retention for weekly cohorts of new users."""
    return customers.cohort_retention(store_events(spark, data_dir), start_date, as_of)


def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active user counts for each day."""
    return customers.rolling_active_users(
        store_events(spark, data_dir), start_date, as_of
    )


def user_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    return customers.rfm_scores(store_events(spark, data_dir), as_of)


def segment_migration(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute user migration between value segments over the last 30 days."""
    return customers.segment_migration(store_events(spark, data_dir), as_of)


def repeat_purchase_curve(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute the cumulative repeat purchase rate by days elapsed and first purchase category."""
    return customers.repeat_purchases(store_events(spark, data_dir), start_date, as_of)


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into households linked by shared sessions or home addresses."""
    return customers.identity_groups(store_events(spark, data_dir))


def attribution_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the campaign of the last ad click in the preceding week."""
    return marketing.last_click_attribution(store_events(spark, data_dir))


def attribution_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit campaigns by splitting each purchase equally across the preceding week's ad clicks."""
    return marketing.linear_attribution(store_events(spark, data_dir))


def attribution_markov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's removal effect on conversion probability."""
    return marketing.markov_attribution(store_events(spark, data_dir))


def campaign_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by campaign and number of exposure days per user."""
    return marketing.frequency_response(store_events(spark, data_dir))


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign pairs with overlapping audiences."""
    return marketing.audience_overlap(store_events(spark, data_dir))


def ad_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with bot-like bursts of ad clicks."""
    return marketing.click_bursts(store_events(spark, data_dir))


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products most often viewed in the same session as each product."""
    return products.viewed_together(store_events(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products added to the cart or purchased in the same session."""
    return products.frequent_baskets(store_events(spark, data_dir))


def trending_products(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top five products per category by week-over-week gain in distinct users."""
    return products.trending(store_events(spark, data_dir), as_of)


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over transitions between product pages."""
    return products.navigation_rank(store_events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate active users per period from them alone."""
    sketch_table = Warehouse.scratch(spark).table("daily_user_sketches")
    sketch_table.append(
        summaries.daily_user_sketches(store_events(spark, data_dir)), "start"
    )
    return summaries.active_users_from_sketches(sketch_table.read())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of session duration, event count and revenue."""
    return summaries.session_quantiles(store_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, products and IP addresses that account for at least 1% of traffic."""
    return summaries.heavy_hitters(store_events(spark, data_dir))


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events of a deterministic 10% session sample and return per-session totals."""
    sample_table = Warehouse.scratch(spark).table("sampled_events")
    sample_table.append(
        summaries.sample_sessions(store_events(spark, data_dir)), "start"
    )
    sessions = sample_table.read().groupBy("session_id")
    return sessions.agg(count("*").alias("events"), F.sum("revenue").alias("revenue"))
