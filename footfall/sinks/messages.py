"""Serialize stored events as keyed JSON messages for replay into a sharded stream."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from footfall.functions import utc
from footfall.functions.measures import is_filled

log = logging.getLogger(__name__)

DEFAULT_SHARDS = 2


def serialize_event(events: DataFrame) -> Column:
    """Serialize each event as single-line JSON, preserving nulls and microsecond precision."""
    fields = [
        utc.format_iso(name).alias(name) if dtype == "timestamp" else col(name)
        for name, dtype in events.dtypes
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _warn_missing_keys(count: int) -> None:
    if count:
        log.warning(
            "%d events have no user_id to key them by and were not published", count
        )


def build_ordered_messages(
    events: DataFrame, num_shards: int = DEFAULT_SHARDS, warn: bool = True
) -> DataFrame:
    """Build one `message` per event in replay order, with `user_id` as the `partition_key`.

    A user always hashes to the same shard. Output is range-partitioned by shard and time, so hot
    users and heavily duplicated events can span multiple tasks. Events without a user ID have no
    key and are dropped. If `warn` is set, an extra scan counts them and logs a warning.
    """
    if warn:
        _warn_missing_keys(events.filter(~is_filled("user_id")).count())
    replay_order = ("shard", "timestamp", "event_id")
    return (
        events.filter(is_filled("user_id"))
        .withColumn("shard", pmod(xxhash64("user_id"), lit(num_shards)).cast("int"))
        .withColumn("input_split", spark_partition_id())
        .repartitionByRange(*replay_order, "input_split")
        .sortWithinPartitions(*replay_order)
        .select(
            col("user_id").alias("partition_key"),
            "event_id",
            "timestamp",
            "shard",
            serialize_event(events).alias("message"),
        )
    )


def write_messages(
    events: DataFrame, num_shards: int, write_fn: Callable[[DataFrame], None]
) -> None:
    """Write ordered messages with `write_fn`, counting events without a key during the write."""
    input_metrics = Observation()
    output_metrics = Observation()
    has_key = is_filled("user_id")
    key_counts = count_if(has_key).alias("keyed"), count_if(~has_key).alias("keyless")
    messages = build_ordered_messages(
        events.observe(input_metrics, *key_counts), num_shards, warn=False
    )
    write_fn(messages.observe(output_metrics, F.count("*").alias("rows")))
    # Range partitioning reads each event twice: to sample boundaries, then to shuffle. If the keyed
    # count is not exactly doubled (e.g. skewed splits were resampled), fall back to an extra scan.
    if (
        output_metrics.get["rows"]
        and input_metrics.get["keyed"] == 2 * output_metrics.get["rows"]
    ):
        _warn_missing_keys(input_metrics.get["keyless"] // 2)
    else:
        _warn_missing_keys(events.filter(~has_key).count())


def publish_events(
    events: DataFrame, path: str, num_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Write messages to a new path as Parquet, partitioned by shard, and return them.

    Reading a shard's files in filename order replays each user's events in order.
    """
    messages = build_ordered_messages(events, num_shards)
    messages.write.partitionBy("shard").parquet(path)
    return (
        events.sparkSession.read.schema(messages.schema)
        .parquet(path)
        .select(*messages.columns)
    )
