"""A configurable event stream backed by a Kafka topic or a directory of files."""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, monotonically_increasing_id, now

from footfall.sinks.messages import (
    DEFAULT_SHARDS,
    build_ordered_messages,
    write_messages,
)
from footfall.sources.records import (
    RECORD_SCHEMA,
    arrived_since,
    as_base64,
    records_from_kafka,
)

MAX_BATCH_RECORDS = 100

# Spark's built-in file writers report Observation metrics. Other connectors may never do so.
_OBSERVED_FORMATS = ("parquet", "orc", "json", "csv")


@dataclass(frozen=True)
class EventStream:
    """A Spark format with its options: `path` for files, the servers and `topic` for Kafka.

    A micro-batch holds at most `batch_records` records. Files are read whole, so each is written
    with at most `file_records` records, and a batch reads as many files as fit, but at least one.
    """

    format: str
    options: Mapping[str, str]
    batch_records: int = MAX_BATCH_RECORDS
    file_records: int = MAX_BATCH_RECORDS

    def publish(self, events: DataFrame, shards: int = DEFAULT_SHARDS) -> None:
        """Append one JSON record per event, keyed by user; warn about events with no user."""
        if self.format in _OBSERVED_FORMATS:
            write_messages(events, shards, self._append)
        else:
            self._append(build_ordered_messages(events, shards))

    def _append(self, messages: DataFrame) -> None:
        if self.format == "kafka":
            writer = messages.selectExpr(
                "partition_key AS key", "message AS value"
            ).write
        else:
            sequence_number = format_string(
                f"{time.time_ns():020d}%020d", monotonically_increasing_id()
            )
            writer = messages.select(
                sequence_number.alias("sequence_number"),
                format_string("shard-%03d", "shard").alias("shard_id"),
                "partition_key",
                now().alias("arrived_at"),
                as_base64("message").alias("data"),
            ).write.option("maxRecordsPerFile", self.file_records)
        if self.format == "parquet":
            # The default Snappy codec only compresses repeated sequences, which are rare in base64.
            writer = writer.option("compression", "zstd")
        writer.save(format=self.format, mode="append", **self.options)

    def records(
        self, spark: SparkSession, start_at: datetime | None = None
    ) -> DataFrame:
        """Stream the records that arrived at or after `start_at`, or all records if it is None."""
        reader = spark.readStream.format(self.format)
        if self.format == "kafka":
            kafka_options = {
                "subscribe": self.options["topic"],
                "startingOffsets": "earliest",
            }
            reader = reader.options(
                maxOffsetsPerTrigger=self.batch_records, **kafka_options
            )
            return arrived_since(
                records_from_kafka(reader.load(**self.options)), start_at
            )
        max_files = max(1, self.batch_records // self.file_records)
        reader = reader.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", max_files)
        return arrived_since(reader.load(**self.options), start_at)
