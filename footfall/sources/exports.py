"""Readers for batch exports: files that each contain one JSON array of events, often multiline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from footfall.functions.documents import (
    event_fields,
    event_json_fields,
    location_fields,
    with_json_documents,
)
from footfall.session import spread

log = logging.getLogger(__name__)

_MAX_LOGGED_FILES = 20


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read exported files as rows of `file_name` and `body`.

    `path` may be a JSON file, a directory tree of JSON files, or a `.parquet` table that archives
    them in these two columns.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spread(spark.read.parquet(path).select("file_name", "body"))
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        col("_metadata.file_path").alias("file_name"), files.value.alias("body")
    )


def parse_export_events(files: DataFrame) -> DataFrame:
    """Parse each array element into a typed event with its location and position in the file.

    Files that are not a single valid array of objects produce no rows.
    """
    return (
        with_json_documents(files, event_json_fields(location=True))
        .select("file_name", posexplode("documents").alias("index", "document"))
        .select(
            "file_name",
            (col("index") + 1).alias("position"),
            *event_fields(),
            *location_fields(),
        )
    )


def unreadable_exports(files: DataFrame) -> DataFrame:
    """Return the names of files that are not a single valid JSON array of objects."""
    parsed_df = with_json_documents(files, event_json_fields(["event_id"]))
    return parsed_df.filter(col("documents").isNull()).select("file_name")


def report_unreadable_exports(files: DataFrame, path: str) -> None:
    """Write all unreadable file names to a new Parquet table and log the first few as a warning."""
    unreadable_df = unreadable_exports(files)
    unreadable_df.write.parquet(path)
    report_df = files.sparkSession.read.schema(unreadable_df.schema).parquet(path)
    file_names = [
        row.file_name for row in report_df.orderBy("file_name").take(_MAX_LOGGED_FILES)
    ]
    if file_names:
        log.warning(
            "Unreadable exports, all listed in %s: %s", path, ", ".join(file_names)
        )
