"""Entry points for running data quality checks on a dataset."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, split

from footfall.functions import utc
from footfall.quality import drift, health, quarantine, validation
from footfall.quality.files import validate_against_suites, validate_exports
from footfall.quality.history import ValidationHistory
from footfall.quality.profile import profile_columns
from footfall.quality.suites import SuiteStore, validate_stored_suites
from footfall.schema import EVENT_FIELDS
from footfall.session import create_literal_df, materialize, new_scratch_path
from footfall.sinks.warehouse import Warehouse
from footfall.sources.dataset import (
    AS_OF,
    FIRST_DAY,
    read_table,
    read_unparsed,
    store_events,
    table_path,
)

log = logging.getLogger(__name__)


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored events against the eight standard rules."""
    return validation.validate(store_events(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the standard suite's results on the stored events in one row, listing failed rules."""
    return validation.summarize(store_events(spark, data_dir))


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the standard suite's results for each delivery and write an HTML report."""
    history = ValidationHistory(Warehouse.scratch(spark))
    history.record(read_table(spark, data_dir, "incoming_events"))
    log.info("Quality page: %s", history.write_page(new_scratch_path(spark, "pages")))
    return history.read()


def quality_check_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each exported batch against the standard suite."""
    store = SuiteStore(spark, new_scratch_path(spark, "suites"))
    return validate_exports(spark, table_path(data_dir, "batch_files"), store)


def quality_check_named_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the team-defined suites and validate every exported batch against each one."""
    store = SuiteStore(spark, new_scratch_path(spark, "suites"))
    suite_names = store.save_definitions(read_table(spark, data_dir, "quality_rules"))
    results = materialize(
        validate_against_suites(table_path(data_dir, "batch_files"), store, suite_names)
    )
    rule = explode(split("failed_names", ",")).alias("rule")
    failures = results.filter("failed_rules > 0").select("suite_name", rule)
    for failure in sorted(failures.groupBy("suite_name", "rule").count().collect()):
        log.warning("Suite %s: %s fails in %d files", *failure)
    return results.drop("failed_names")


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored events into clean and quarantine tables and return the quarantined rows."""
    quarantined = quarantine.quarantine(
        store_events(spark, data_dir), Warehouse.scratch(spark), "start"
    )
    return quarantined.select(*EVENT_FIELDS, "broken_rules")


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid stored events, then release and return those that pass once normalized."""
    warehouse = Warehouse.scratch(spark)
    quarantine.quarantine(store_events(spark, data_dir), warehouse, "start")
    return quarantine.release(warehouse, "release").select(*EVENT_FIELDS)


def quality_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each standard rule's failure rate per event date and over the preceding week."""
    return validation.daily_trend(store_events(spark, data_dir))


def quality_stored_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored events against the team-defined rules in `quality_rules`."""
    definitions = read_table(spark, data_dir, "quality_rules")
    return validate_stored_suites(store_events(spark, data_dir), definitions)


def quality_unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid event and device types, with the corrected value where one exists."""
    return validation.unexpected_values(store_events(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the stored events."""
    return profile_columns(store_events(spark, data_dir))


def _read_current_and_baseline(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return store_events(spark, data_dir), read_table(spark, data_dir, "baseline_events")


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift metrics for the stored events relative to the baseline."""
    return drift.drift_metrics(*_read_current_and_baseline(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare relative value frequencies in the stored and baseline events to explain drift."""
    return drift.compare_value_frequencies(*_read_current_and_baseline(spark, data_dir))


def drift_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance between the stored and baseline distributions of price and revenue."""
    return drift.distribution_drift(*_read_current_and_baseline(spark, data_dir))


def drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each day's drift relative to the previous seven days."""
    return drift.daily_drift(store_events(spark, data_dir))


def traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY + utc.WEEK,
    as_of: date = AS_OF,
) -> DataFrame:
    """Classify each hourly event count as normal, a spike or a drop."""
    return health.traffic_anomalies(store_events(spark, data_dir), start_date, as_of)


def ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stream ingestion health metrics per shard and hour."""
    return health.ingest_health(read_unparsed(spark, data_dir, "stream_records"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the streamed events, purchases and revenue missed at each lateness threshold."""
    return health.lateness_profile(read_unparsed(spark, data_dir, "stream_records"))
