"""Tests for batch job output, recovery after interruption, and idempotency."""

from __future__ import annotations

import gzip
import json
import os
from datetime import date

import pytest
from pyspark.sql.functions import broadcast, col, input_file_name, lit, sha2

from footfall.operators import screening
from footfall.plans import compaction, queries, restatement, transform, versions
from footfall.plans.star import StarSchema
from footfall.session import settings_for_now
from footfall.sinks.warehouse import Warehouse
from footfall.sources.dataset import read_table, store_events
from footfall.statements import statement
from tests.support import (
    assert_same_rows,
    at,
    with_read_counter,
    event,
    make_events_df,
    get_executed_plan,
    run_sql,
    measure_shuffle_bytes,
    to_tuples,
)

EVENTS_FILE_PATH = "year=2024/month=03/day=01/hour=09/events.json"

# Intentionally truncated JSON body.
TRUNCATED_JSON = '{"user_id": "u'


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.path, warehouse.database)


def is_first_partition_version(df, day: str) -> bool:
    files = df.filter(col("date") == day).select(input_file_name()).collect()
    return bool(files) and all("/_v1/" in name for (name,) in files)


def test_session_metrics_plan_does_not_sort_events(spark, awkward_dir):
    plan = get_executed_plan(queries.etl_session_metrics(spark, awkward_dir))
    assert not [
        line for line in plan.splitlines() if "Sort" in line and "session_id" in line
    ]


def test_merge_removes_event_from_old_partition_when_date_changes(spark, warehouse):
    merged = versions.MergedEvents(warehouse)
    merged.start_from(make_events_df(spark, [event(), event(event_id=None)]))
    for day, new_ts in [
        (4, None),
        (5, at("2024-03-02T08:00")),
        (6, at("2024-03-01T08:00")),
    ]:
        correction = event(timestamp=new_ts, received_at=at(f"2024-03-0{day}"))
        merged.merge(make_events_df(spark, [correction]), str(day))
        assert to_tuples(merged.rows.read().select("date")) == [
            (new_ts and new_ts.date(),)
        ]
    assert warehouse.table(versions.EVENTS_WITHOUT_ID).read().count() == 1


def test_stored_events_are_shuffled_on_initial_load_but_not_on_merge(spark, warehouse):
    ids = spark.range(50_000).select(
        sha2(col("id").cast("string"), 512).alias("event_id")
    )
    stored = ids.crossJoin(broadcast(make_events_df(spark, [event()]).drop("event_id")))
    correction = event(
        event_id=ids.first()[0], price=20.0, received_at=at("2024-03-04")
    )
    merged = versions.MergedEvents(warehouse)
    batch_df = make_events_df(spark, [correction])
    id_bytes = 50_000 * 128
    with settings_for_now(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_shuffle_bytes(spark, lambda: merged.start_from(stored))
            < 1.5 * id_bytes
        )
        assert (
            measure_shuffle_bytes(spark, lambda: merged.merge(batch_df, "4"))
            < id_bytes / 100
        )
    action_counts = merged.read().groupBy("action", "price").count()
    assert_same_rows(action_counts, [("kept", 10.0, 49_999), ("updated", 20.0, 1)])


def test_merge_reads_batch_once_and_stored_events_at_most_twice(
    spark, warehouse, monkeypatch
):
    source_reads, batch_reads, table_reads = (
        spark.sparkContext.accumulator(0) for _ in range(3)
    )
    stored = [
        event(event_id=f"e{n}", timestamp=at(f"2024-03-0{1 + n % 2}"))
        for n in range(40)
    ]
    merged = versions.MergedEvents(warehouse)
    merged.start_from(with_read_counter(make_events_df(spark, stored), source_reads))

    read = merged.rows.read
    monkeypatch.setattr(
        merged.rows, "read", lambda *args: with_read_counter(read(*args), table_reads)
    )
    correction = event(event_id="e0", price=20.0, received_at=at("2024-03-04"))
    merged.merge(
        with_read_counter(make_events_df(spark, [correction]), batch_reads), "4"
    )
    # The updated date partition is read twice, the unchanged one only once.
    assert (source_reads.value, batch_reads.value, table_reads.value) == (
        3 * 40,
        1,
        2 * 20 + 20,
    )


@pytest.mark.parametrize("small_file_bytes", [0, 1 << 20])
def test_merge_handles_duplicates_nulls_and_stale_updates_with_saturated_prefilter(
    spark, warehouse, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(screening, "SCREEN_ROW_BITS", 1)
    monkeypatch.setattr("footfall.sinks.current._SMALL_FILE_BYTES", small_file_bytes)
    march_1, march_2, march_3 = (at(f"2024-03-0{day}T12:00") for day in (1, 2, 3))
    stored = [event(event_id=f"e{n}") for n in range(100)] + [event(event_id=None)] * 2
    stored += [
        event(event_id=f"e{n}", timestamp=None, price=None) for n in range(50, 100)
    ]
    newer = [event(event_id=f"e{n}", timestamp=march_2, price=None) for n in range(30)]
    newer += [event(event_id="new", timestamp=None), event(event_id=None)] * 2
    stale = [
        event(event_id=event_id, timestamp=march_3)
        for event_id in ("e0", "e30", "new", "")
    ]

    merged = versions.MergedEvents(warehouse)
    merged.start_from(make_events_df(spark, stored))
    for day, rows in {"5": newer, "6": [], "4": stale}.items():
        received_at = lit(at(f"2024-03-0{day}"))
        merged.merge(
            make_events_df(spark, rows).withColumn("received_at", received_at), day
        )

    expected = [(f"e{n}", march_2, None, "updated") for n in range(30)]
    expected += [(f"e{n}", march_1, 10.0, "kept") for n in range(31, 100)]
    expected += [("e30", march_3, 10.0, "updated"), ("", march_3, 10.0, "inserted")]
    expected += [("new", None, 10.0, "inserted")]
    assert_same_rows(
        merged.read().select("event_id", "timestamp", "price", "action"), expected
    )
    assert warehouse.table(versions.EVENTS_WITHOUT_ID).read().count() == 4


@pytest.mark.parametrize("started", [False, True])
def test_merge_into_empty_table_deduplicates_by_event_id(spark, warehouse, started):
    merged = versions.MergedEvents(warehouse)
    if started:
        merged.start_from(make_events_df(spark, []))
    duplicates = [
        event(price=price, received_at=at("2024-03-04")) for price in (1.0, 2.0, None)
    ]
    merged.merge(make_events_df(spark, duplicates), "4")
    assert_same_rows(merged.read().select("price", "action"), [(2.0, "inserted")])


def test_second_deduplication_pass_removes_no_rows(spark, awkward_dir):
    deduped = versions.deduplicate_events(store_events(spark, awkward_dir))
    assert_same_rows(
        versions.deduplicate_events(deduped), deduped.withColumn("copies", lit(1))
    )


def test_session_refresh_overwrites_only_affected_partitions(spark, warehouse):
    stored = [
        event(),
        event(event_id="e2", timestamp=at("2024-03-02")),
        event(timestamp=None),
    ]
    late_events = [
        event(event_id="new"),
        event(event_id=None, timestamp=None),
        stored[1],
    ]
    events = transform.build_event_facts(make_events_df(spark, stored))
    sessions = restatement.store_session_metrics(events, warehouse)

    for _ in range(2):
        restatement.refresh_session_metrics(
            events, make_events_df(spark, late_events), sessions
        )
        metrics = sessions.read().select("date", "total_events", "added_events")
        expected = [(date(2024, 3, 1), 2, 1), (date(2024, 3, 2), 1, 0), (None, 2, 1)]
        assert_same_rows(metrics, expected)
        assert is_first_partition_version(sessions.read(), "2024-03-02")


def test_restated_product_metrics_match_full_rebuild(spark, warehouse):
    unchanged = [
        event(event_id="e3", timestamp=at("2024-02-01")),
        event(event_id=None, price=4.0),
    ]
    stored = [event(), event(), event(event_id="e2", product_id="p2"), *unchanged]
    latest = [event(price=7.0), event(event_id="e2", product_id="p2", timestamp=None)]
    incoming = [{**row, "received_at": at("2024-03-05")} for row in latest]
    incoming.append(event(price=99.0, received_at=at("2024-03-04")))
    events = transform.build_event_facts(make_events_df(spark, stored))
    products = restatement.store_product_metrics(events, warehouse)

    rebuilt = transform.build_warehouse_tables(
        make_events_df(spark, unchanged + latest)
    )["product_metrics"]
    for _ in range(2):
        corrections = make_events_df(spark, incoming)
        changes = restatement.restate_product_metrics(events, corrections, products)
        assert sorted(row.action for row in changes.collect()) == [
            "delete",
            "insert",
            "update",
        ]
        assert_same_rows(products.read(), rebuilt)
    assert is_first_partition_version(products.read(), "2024-02-01")


def test_compaction_processes_each_object_once_and_keeps_one_file_per_date(
    spark, warehouse, awkward_dir
):
    objects = read_table(spark, awkward_dir, "lake_objects")
    compaction.compact_lake(
        objects.filter(col("modified_at") < at("2024-02-28")), warehouse
    )
    table = compaction.compact_lake(objects, warehouse)
    files = sorted(table.read().inputFiles())
    compaction.compact_lake(objects, warehouse)

    expected = run_sql(statement("plans", "lake_compaction"), awkward_dir)
    assert_same_rows(compaction.summarize_compacted_dates(table.read()), expected)
    assert (
        sorted(table.read().inputFiles()) == files and len(files) == expected.num_rows
    )
    uncompacted_df = warehouse.table(compaction.UNCOMPACTED_OBJECTS).read()
    assert table.read().count() + uncompacted_df.count() == objects.count()


def test_star_schema_has_referential_integrity(spark, data_dir):
    usage = queries.star_schema_load(spark, data_dir)
    expected = run_sql(statement("plans", "dimension_usage"), data_dir)
    assert_same_rows(usage.drop("surrogate_key"), expected)
    assert (
        usage.select("dimension", "surrogate_key").dropna().distinct().count()
        == usage.count()
    )


def test_surrogate_keys_are_stable_under_hash_collisions(spark, warehouse):
    def make_user_events(ids):
        return make_events_df(
            spark, [event(user_id=f"u{n}", revenue=float(n)) for n in ids]
        )

    star = StarSchema(warehouse, key_bits=8)
    star.load(make_user_events(range(30)), "first")
    initial_members = set(to_tuples(star.members()))
    usage = star.load(make_user_events(range(20, 50)), "second").filter(
        "dimension = 'user'"
    )

    assert initial_members < set(to_tuples(star.members()))
    expected = [(f"u{n}", float(n) * (2 if 20 <= n < 30 else 1)) for n in range(50)]
    assert_same_rows(usage.select("natural_key", "revenue"), expected)


def test_star_schema_check_detects_missing_dimension_member(spark, warehouse):
    star = StarSchema(warehouse)
    star.load(make_events_df(spark, [event()]), "first")
    star.facts.append(
        star.facts.read().withColumn("device_key", lit(7).cast("long")), "stray"
    )
    with pytest.raises(ValueError, match="exactly one member"):
        star.check()
