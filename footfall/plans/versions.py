"""Deduplicate, merge and reconcile event versions from retries, late arrivals and corrections."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, when, xxhash64

from footfall.functions import utc
from footfall.operators.joins import join_on, union_by_name
from footfall.operators.screening import BloomFilter
from footfall.schema import EVENT_COLUMNS, EVENT_FIELDS
from footfall.session import materialize, store
from footfall.sinks.current import TOMBSTONE_COLUMN, CurrentTable
from footfall.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

EVENTS_WITHOUT_ID = "events_without_id"

_NON_KEY_FIELDS = tuple(name for name in EVENT_FIELDS if name != "event_id")


def _id_hash() -> Column:
    return xxhash64(col("event_id").cast("string"))


def quarantine_events_without_id(
    events: DataFrame, warehouse: Warehouse, load_id: str
) -> None:
    """Append events with a null ID to a quarantine table, since they cannot be versioned."""
    without_id = events.filter(col("event_id").isNull()).select(*EVENT_FIELDS)
    if count := warehouse.table(EVENTS_WITHOUT_ID).append(without_id, load_id):
        log.warning("Load %s set aside %d events without event_id", load_id, count)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the earliest row per event ID, with the ID's original row count in `copies`.

    Ties are broken by the remaining fields in ascending order, nulls last. Using an aggregate lets
    each task reduce an ID's duplicates to one row before the shuffle.
    """
    sort_fields = [
        "timestamp",
        *(name for name in _NON_KEY_FIELDS if name != "timestamp"),
    ]
    nulls_last_keys = [
        key for name in sort_fields for key in (col(name).isNull(), col(name))
    ]
    return (
        events.dropna(subset="event_id")
        .groupBy("event_id")
        .agg(
            F.min(struct(*nulls_last_keys)).alias("kept"), F.count("*").alias("copies")
        )
        .select("event_id", *[f"kept.{name}" for name in _NON_KEY_FIELDS], "copies")
    )


def latest_version(fields: Sequence[str]) -> Column:
    """Return an aggregate expression that selects the most recently received version.

    Ties are broken by `fields` in descending order, nulls last.
    """
    return F.max(struct("received_at", *fields))


def _select_latest_rows(versions: DataFrame) -> DataFrame:
    """Select the latest version of each event ID for the merged table."""
    latest = latest_version([*_NON_KEY_FIELDS, "date"]).alias("newest")
    by_id = versions.groupBy("event_id").agg(
        latest, F.max("was_stored").alias("was_stored")
    )
    return by_id.select("event_id", "newest.*", "was_stored")


class MergedEvents:
    """A date-partitioned event table that holds only the latest version of each event ID.

    A merge rewrites the affected partitions, including the old partition of any event whose date
    changes. Merges are idempotent and can be applied in any order.
    """

    def __init__(self, warehouse: Warehouse, name: str = "merged_events") -> None:
        self.warehouse = warehouse
        extra_cols = {
            "received_at": "timestamp",
            "was_stored": "boolean",
            "date": "date",
        }
        schema = ", ".join(
            f"`{column}` {dtype}"
            for column, dtype in (EVENT_COLUMNS | extra_cols).items()
        )
        self.rows = CurrentTable(warehouse, name, schema, "date", ["event_id"])

    def start_from(self, stored: DataFrame) -> None:
        """Load the table, if uninitialized, with events treated as older than any delivery.

        A Bloom filter on ID hashes finds possible duplicates, so only those rows are shuffled by
        ID. A single scan extracts both these rows and the rows with a null ID.
        """
        if self.rows.version:
            return
        null_received_at = lit(None).cast("timestamp").alias("received_at")
        events = stored.select(*EVENT_FIELDS, null_received_at)
        is_null_id = col("event_id").isNull()
        hash_counts = (
            events.filter(~is_null_id).groupBy(_id_hash().alias("id_hash")).count()
        )
        duplicate_filter = BloomFilter(
            hash_counts.filter(col("count") > 1), col("id_hash")
        )
        flagged_events, unique_events = duplicate_filter.split(
            events, _id_hash(), let_through=is_null_id
        )
        flagged_events = store(flagged_events, "unusual-ids")
        quarantine_events_without_id(flagged_events, self.warehouse, "start")
        candidates = flagged_events.filter(~is_null_id)
        latest = candidates.groupBy("event_id").agg(
            latest_version(_NON_KEY_FIELDS).alias("newest")
        )
        deduplicated = unique_events.unionByName(latest.select("event_id", "newest.*"))
        self.rows.replace(
            deduplicated.withColumns({"was_stored": lit(True), "date": utc.date_of()})
        )

    def merge(self, delivery: DataFrame, load_id: str) -> None:
        """Upsert new, late and corrected events, each with its `received_at`, into the table.

        Partitions that receive events are rewritten anyway, so their stored versions are resolved
        during the rewrite. Other partitions are scanned for IDs only, to find events changing date.
        """
        if self.warehouse.table(EVENTS_WITHOUT_ID).has(load_id):
            return
        delivery = materialize(delivery.select(*EVENT_FIELDS, "received_at"))
        cast_cols = [
            col(name).cast(self.rows.schema[name].dataType) for name in delivery.columns
        ]
        extra_cols = {
            "was_stored": lit(False),
            "date": utc.date_of(),
            TOMBSTONE_COLUMN: lit(False),
        }
        incoming = (
            delivery.dropna(subset="event_id")
            .select(*cast_cols)
            .withColumns(extra_cols)
        )
        other_partition_rows = self.rows.read_other_partitions(
            self.rows.partitions_of(incoming)
        )
        tombstones = find_stored_versions(other_partition_rows, incoming).select(
            "event_id", "date", lit(True).alias(TOMBSTONE_COLUMN)
        )
        self.rows.upsert(
            union_by_name([incoming, tombstones]), resolve=_select_latest_rows
        )
        # This write must come last, because it marks the delivery as merged for later runs.
        quarantine_events_without_id(delivery, self.warehouse, load_id)

    def read(self) -> DataFrame:
        """Return the current events, each with its `action`: kept, inserted or updated."""
        action = (
            when(col("received_at").isNull(), "kept")
            .when(col("was_stored"), "updated")
            .otherwise("inserted")
        )
        return self.rows.read().select(
            *EVENT_FIELDS, "received_at", action.alias("action")
        )


def find_stored_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored rows whose ID appears in the incoming events.

    Prefiltering with a Bloom filter avoids shuffling the large stored table, even when there are
    too many IDs to broadcast.
    """
    ids = incoming.select("event_id").dropna()
    candidates, _ = BloomFilter(ids, _id_hash()).split(
        stored.dropna(subset="event_id"), _id_hash()
    )
    return join_on(candidates, ids.distinct(), ["event_id"], "semi")


def reconcile_deliveries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count rows per delivery that are new, identical to a stored row, changed or missing an ID."""
    versions = materialize(
        find_stored_versions(stored, incoming).select(*EVENT_FIELDS).distinct()
    )
    existing_ids = versions.select("event_id", lit(True).alias("is_known")).distinct()
    delivery_date = utc.date_of("received_at").alias("delivery_date")
    counts = incoming.groupBy(delivery_date, *EVENT_FIELDS).count()
    counts = join_on(
        counts, versions.withColumn("is_identical", lit(True)), EVENT_FIELDS, "left"
    )
    counts = join_on(counts, existing_ids, ["event_id"], "left")
    status = (
        when(col("event_id").isNull(), "no_id")
        .when(col("is_identical"), "identical")
        .when(col("is_known"), "changed")
        .otherwise("new")
    )
    is_late = utc.date_of() < col("delivery_date")
    return counts.groupBy("delivery_date", status.alias("status")).agg(
        F.sum("count").alias("row_count"),
        count_distinct("event_id").alias("event_ids"),
        F.sum(when(is_late, col("count")).otherwise(0)).alias("late_rows"),
        F.sum(col("revenue") * col("count")).alias("revenue"),
    )
