"""Quarantine events that fail validation, and release those that can be corrected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from footfall.quality.rules import STANDARD_RULES, InSet, Rule
from footfall.quality.validation import matching_rule_names
from footfall.session import create_literal_df
from footfall.sinks.current import CurrentTable
from footfall.sinks.tables import LOAD_ID
from footfall.sinks.warehouse import Warehouse

CLEAN_EVENTS = "clean_events"
QUARANTINED_EVENTS = "quarantined_events"
RELEASES = "quarantine_releases"


def _split_by_validity(
    events: DataFrame, rules: Sequence[Rule]
) -> dict[str, DataFrame]:
    """Split events into valid and invalid DataFrames, keyed by target table name."""
    violated_rules = matching_rule_names(rules, [rule.broken(events) for rule in rules])
    flagged_events = events.withColumn("broken_rules", violated_rules)
    is_valid = col("broken_rules") == ""
    return {
        CLEAN_EVENTS: flagged_events.filter(is_valid).drop("broken_rules"),
        QUARANTINED_EVENTS: flagged_events.filter(~is_valid),
    }


def _open_quarantine_table(
    warehouse: Warehouse, event_schema: StructType
) -> CurrentTable:
    schema = (
        event_schema.toNullable().add("broken_rules", "string").add(LOAD_ID, "string")
    )
    return CurrentTable(warehouse, QUARANTINED_EVENTS, schema, LOAD_ID)


def quarantine(
    events: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Append events to the clean or quarantine table and return those quarantined by this load.

    Quarantined rows list the rules they violate in `broken_rules`.
    """
    splits = _split_by_validity(events, rules)
    clean_table = warehouse.table(CLEAN_EVENTS)
    quarantine_table = _open_quarantine_table(warehouse, events.schema)
    if not clean_table.has(load_id):
        invalid_count = quarantine_table.replace(
            splits[QUARANTINED_EVENTS].withColumn(LOAD_ID, lit(load_id))
        )
        valid_count = clean_table.append(splits[CLEAN_EVENTS], load_id)
        if valid_count + invalid_count != (total := events.count()):
            raise ValueError(
                f"{valid_count} clean and {invalid_count} bad rows do not add up to {total}"
            )
    warehouse.register(clean_table, load_id)
    return quarantine_table.read(col(LOAD_ID) == load_id).drop(LOAD_ID)


def release(
    warehouse: Warehouse, load_id: str, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Move quarantined events to the clean table if they pass after normalizing case and spaces.

    Returns the released events and leaves the rest unchanged. Events are written to the clean table
    before removal from quarantine, so an interrupted run loses no data and can be retried with the
    same `load_id`. A `load_id` covers only the loads that were in quarantine when it was first used.
    """
    clean_table = warehouse.table(CLEAN_EVENTS)
    quarantine_table = _open_quarantine_table(
        warehouse, clean_table.read_load(load_id).schema
    )
    corrections = {
        rule.column: coalesce(rule.meant(col(rule.column)), rule.column)
        for rule in rules
        if isinstance(rule, InSet)
    }
    releases_table = warehouse.table(RELEASES)
    partition_rows = zip(warehouse.partitions(QUARANTINED_EVENTS))
    releases_table.append(
        create_literal_df(warehouse.spark, partition_rows, "held string").coalesce(1),
        load_id,
    )
    partitions = [row.held for row in releases_table.read_load(load_id).collect()]
    corrected = quarantine_table.read_partitions(partitions).withColumns(
        {"as_held": struct("*"), **corrections}
    )
    splits = _split_by_validity(corrected, rules)
    clean_table.append(splits[CLEAN_EVENTS].drop("as_held", LOAD_ID), load_id)
    quarantine_table.replace(splits[QUARANTINED_EVENTS].select("as_held.*"), partitions)
    warehouse.register(clean_table, load_id)
    return clean_table.read_load(load_id)
