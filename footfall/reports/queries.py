"""Entry points for running reports on a dataset."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.functions import utc
from footfall.plans.transform import EVENTS, build_event_facts
from footfall.reports import standard, trends
from footfall.reports.refresh import refresh_reports
from footfall.sinks.warehouse import Warehouse
from footfall.sources.dataset import AS_OF, FIRST_DAY, store_events


def _read_events_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_events(spark, data_dir).withColumn("date", utc.date_of())


def report_daily(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Report active users, revenue and conversion for each of the last 30 days."""
    return standard.daily(_read_events_with_date(spark, data_dir), as_of)


def report_top_products(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the top five products by revenue in each category over the last 7 days."""
    return standard.top_products(_read_events_with_date(spark, data_dir), as_of)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's sessions, lifetime value, purchases, last activity and segment."""
    return standard.user_profiles(_read_events_with_date(spark, data_dir))


def report_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and average metrics of the four customer value segments."""
    return standard.segments(_read_events_with_date(spark, data_dir))


def report_campaigns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report reach, revenue and conversion for the larger campaigns over the last 30 days."""
    return standard.campaigns(_read_events_with_date(spark, data_dir), as_of)


def report_devices(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report users, revenue and conversion by device type over the last 7 days."""
    return standard.devices(_read_events_with_date(spark, data_dir), as_of)


def report_locations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report users, revenue and conversion by country and device over the last 7 days."""
    return standard.locations(_read_events_with_date(spark, data_dir), as_of)


def report_hourly(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Report traffic and revenue by hour of day over the last 7 days."""
    return standard.hourly(_read_events_with_date(spark, data_dir), as_of)


def session_funnel_flags(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag the funnel steps reached by each session in the last 7 days."""
    return standard.funnel_flags(_read_events_with_date(spark, data_dir), as_of)


def report_funnel(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count the sessions that reached each funnel step in the last 7 days."""
    return standard.funnel(_read_events_with_date(spark, data_dir), as_of)


def reports_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load events into a scratch warehouse, publish all seven reports and return row counts."""
    warehouse = Warehouse.scratch(spark)
    events_table = warehouse.table(EVENTS, "date")
    events_table.append(build_event_facts(store_events(spark, data_dir)), "start")
    warehouse.register(events_table)
    return refresh_reports(warehouse, as_of)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of events, users, purchases and revenue by week, category and device."""
    return trends.revenue_cube(store_events(spark, data_dir))


def revenue_trend(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    as_of: date = AS_OF,
) -> DataFrame:
    """Report daily revenue and running metrics for each category."""
    return trends.revenue_trend(store_events(spark, data_dir), start_date, as_of)


def revenue_bridge(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Attribute each category's weekly revenue change to traffic, conversion and order value."""
    return trends.revenue_bridge(store_events(spark, data_dir), as_of)
