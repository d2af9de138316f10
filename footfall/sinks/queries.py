"""Entry points for running export jobs on a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from footfall.session import create_literal_df, new_scratch_path
from footfall.sinks.jdbc import SqlWarehouse, resolve_warehouse
from footfall.sinks.messages import publish_events
from footfall.sources.dataset import store_events


def publish_keyed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored events as JSON messages, keyed by user, across two shards."""
    return publish_events(
        store_events(spark, data_dir), new_scratch_path(spark, "messages")
    )
