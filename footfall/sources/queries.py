"""Queries that run the source readers and the crawler on a dataset."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.session import new_scratch_path
from footfall.sinks.warehouse import Warehouse
from footfall.sources import exports
from footfall.sources.catalog import Crawler
from footfall.sources.dataset import read_unparsed, table_path


def scan_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed events from all batch exports, logging a warning for unreadable files."""
    files = exports.read_exports(spark, table_path(data_dir, "batch_files"))
    exports.report_unreadable_exports(
        files, new_scratch_path(spark, "unreadable-exports")
    )
    return exports.parse_export_events(files)
