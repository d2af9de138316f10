"""Spark session setup, shared scratch storage and reliable checkpointing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Defaults for sessions created by this library. These settings do not affect results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    app_name: str = "footfall",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return tune_session(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply performance defaults to a running session without overriding explicit settings.

    Skewed joins are optimized even if that adds a shuffle, and small shuffles still use every
    core. Partition discovery runs one task per core (minimum 8) rather than one per directory.
    """
    apply_default_settings(
        spark,
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                max(get_parallelism(spark), 8)
            ),
        },
    )
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any settings not already set on the session and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def settings_for_now(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's default parallelism."""
    return spark.sparkContext.defaultParallelism


def is_single_node(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the local file system."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under `spark.checkpoint.dir`.

    The setting is required on a cluster. Local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not is_single_node(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage for a single run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame, collecting its row count (`rows`) and `metrics` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed_df = materialize(
        rows.observe(observation, count("*").alias("rows"), *metric_columns)
    )
    return checkpointed_df, observation.get


def store(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, for large results that later steps only partly read.

    Upstream shuffle files are cleaned up as soon as the write completes.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    with settings_for_now(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions in the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(rows: DataFrame, batch_df: DataFrame | None = None) -> DataFrame:
    """Repartition newly read input across all cores if its scan has too few partitions.

    This is useful before parsing, and only shuffles inputs of up to a few megabytes per core.
    For a stream, the partition count comes from `batch_df`, a batch read of the same files.
    """
    parallelism = get_parallelism(rows.sparkSession)
    num_partitions = (rows if batch_df is None else batch_df).rdd.getNumPartitions()
    return rows.repartition(parallelism) if num_partitions < parallelism else rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item in a thread pool so the resulting Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
