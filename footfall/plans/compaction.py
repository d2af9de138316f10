"""Compaction of the raw data lake's many JSON files into a few Parquet files per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, regexp_extract, when

from footfall.functions import utc
from footfall.plans.etl import next_load_id, stopped_loads
from footfall.schema import EVENT_FIELDS
from footfall.session import materialize, store
from footfall.sinks.current import CurrentTable
from footfall.sinks.warehouse import Warehouse
from footfall.sources.lake import objects_among, parse_objects, traceable_key

COMPACTED_EVENTS = "compacted_events"
COMPACTED_FILES = "compacted_files"
UNCOMPACTED_OBJECTS = "uncompacted_objects"

_COLUMNS = (*EVENT_FIELDS, "location", "source_key", "date")


def _parse_lake_objects(objects: DataFrame) -> DataFrame:
    sources = objects.select(traceable_key(objects).alias("source_key"), "body")
    return parse_objects(sources, location=True).withColumns(
        {"date": utc.date_of(), "body": when(col("is_corrupt"), col("body"))}
    )


def compact_lake(
    objects: DataFrame, warehouse: Warehouse, listing: DataFrame | None = None
) -> CurrentTable:
    """Compact events from new lake objects into UTC date partitions and return the table.

    Only new objects are parsed. If the lake's `listing` is provided, already compacted files are
    not opened at all. Partitions that receive events are fully rewritten, which avoids small files
    however often the job runs. Corrupt records are quarantined, and raw files are never modified.
    """
    schema = _parse_lake_objects(objects).select(*_COLUMNS).schema
    events = CurrentTable(warehouse, COMPACTED_EVENTS, schema, "date")
    files = (objects if listing is None else listing).select(
        "object_key", "modified_at"
    )
    manifest = warehouse.table(COMPACTED_FILES, schema=files.schema)
    quarantine = warehouse.table(UNCOMPACTED_OBJECTS)
    pending_load_ids = stopped_loads(manifest, quarantine, files.select("object_key"))
    new_files = materialize(
        files.distinct().join(manifest.read(), "object_key", "anti")
    )
    if not new_files.isEmpty():
        pending_load_ids.append(next_load_id(manifest, "files"))
        manifest.append(new_files, pending_load_ids[-1])

    for load_id in pending_load_ids:
        batch_objects = objects_among(
            objects, manifest.read_load(load_id), "object_key"
        )
        parsed = store(_parse_lake_objects(batch_objects), "parsed")
        valid_events = parsed.filter(~col("is_corrupt")).select(*_COLUMNS)
        existing_events = events.read_partitions(events.partitions_of(valid_events))
        events.replace(existing_events.unionByName(valid_events), change_id=load_id)
        quarantine.append(
            parsed.filter("is_corrupt").select("source_key", "body"), load_id
        )
    return events


def summarize_compacted_dates(events: DataFrame) -> DataFrame:
    """Return the event count, source folder count, time range and revenue for each date."""
    source_folder = regexp_extract("source_key", r"(?s)^(.*)/", 1)
    return events.groupBy("date").agg(
        count("*").alias("events"),
        count_distinct(source_folder).alias("source_folders"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        F.sum("revenue").alias("revenue"),
    )
