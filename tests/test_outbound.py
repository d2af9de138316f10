"""Tests for JDBC export to an embedded database and for publishing keyed messages."""

from __future__ import annotations

import base64
import json
from collections import defaultdict
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from footfall.plans.transform import build_warehouse_tables
from footfall.session import create_literal_df
from footfall.sinks.jdbc import SqlWarehouse, export_tables, rehearsal_warehouse
from footfall.sinks.messages import build_ordered_messages, publish_events
from footfall.sources.dataset import store_events
from footfall.streaming.streams import EventStream
from tests.support import (
    assert_same_rows,
    at,
    with_read_counter,
    event,
    make_events_df,
    records,
)


@pytest.fixture
def database(spark):
    with rehearsal_warehouse(spark) as target:
        yield target


def read_exported_table(spark, database, table):
    return spark.read.jdbc(database.url, f"{database.schema}.{table}")


def numbers(spark, *values):
    return create_literal_df(spark, [(value,) for value in values], "number int")


def test_export_excludes_duplicates_from_task_retry(spark, database):
    original_append = SqlWarehouse.append
    duplicate_writes = []

    def append_first_staging_twice(target, df, table, **options):
        if "_stage_" in table and not duplicate_writes:
            duplicate_writes.append(
                original_append(target, df.limit(1), table, **options)
            )
        original_append(target, df, table, **options)

    with patch.object(SqlWarehouse, "append", append_first_staging_twice):
        export_tables(spark, {"numbers": numbers(spark, 1, 1, 2)}, database, "first")
    export_tables(spark, {"numbers": numbers(spark, 3)}, database, "second")
    assert duplicate_writes
    assert_same_rows(
        read_exported_table(spark, database, "numbers"), [(1,), (1,), (2,), (3,)]
    )


def test_export_loads_nothing_when_last_table_fails(spark, database):
    database.append(numbers(spark), "narrow", createTableColumnTypes="number SMALLINT")
    tables = {"wide": numbers(spark, 1), "narrow": numbers(spark, 1_000_000)}
    with pytest.raises(Exception, match="SMALLINT"):
        export_tables(spark, tables, database, "load")
    assert read_exported_table(spark, database, "wide").isEmpty()

    tables["narrow"] = numbers(spark, 2)
    assert export_tables(spark, tables, database, "load") == {"wide": 1, "narrow": 1}


def test_export_target_is_read_from_spark_conf(spark):
    # Dummy JDBC URL for this test.
    session = spark.newSession()
    assert SqlWarehouse.from_settings(session) is None
    for name, value in {
        "url": "jdbc:example:store",
        "connections": "32",
        "ssl": "true",
    }.items():
        session.conf.set(f"spark.footfall.export.{name}", value)
    expected = SqlWarehouse(
        "jdbc:example:store", connections=32, options={"ssl": "true"}
    )
    assert SqlWarehouse.from_settings(session) == expected


def test_repr_hides_password():
    # Dummy credentials for this test.
    target = SqlWarehouse("jdbc:example:store", "loader", "made-up-password")
    assert "made-up-password" not in repr(target)
    assert target.properties == {"user": "loader", "password": "made-up-password"}


def test_messages_round_trip_and_are_ordered_per_user(
    spark, awkward_dir, tmp_path, caplog
):
    events = store_events(spark, awkward_dir)
    published = records(publish_events(events, str(tmp_path / "out")))

    def parse_message(message: str) -> tuple:
        fields = json.loads(message)
        fields["timestamp"] = fields["timestamp"] and at(fields["timestamp"])
        fields["price"] = fields["price"] and float(fields["price"])
        return tuple(fields.values())

    keyed_df = events.filter("user_id != ''")
    assert_same_rows([parse_message(row["message"]) for row in published], keyed_df)
    assert not any("\n" in row["message"] for row in published)
    assert f"{events.count() - keyed_df.count()} events have no user_id" in caplog.text

    shards_by_key = defaultdict(set)
    timestamps_by_key = defaultdict(list)
    for file in sorted((tmp_path / "out").glob("shard=*/*.parquet")):
        for row in records(pq.ParquetFile(file).read()):
            shards_by_key[row["partition_key"]].add(file.parent.name)
            timestamps_by_key[row["partition_key"]] += filter(None, [row["timestamp"]])
    assert {tuple(shards) for shards in shards_by_key.values()} == {
        ("shard=0",),
        ("shard=1",),
    }
    assert all(
        timestamps == sorted(timestamps) for timestamps in timestamps_by_key.values()
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_stream_counts_keyless_events_without_extra_scan(
    spark, tmp_path, caplog, file_format
):
    users = ["u1", "u1", "u2", None, ""] * 8
    reads = spark.sparkContext.accumulator(0)
    events = with_read_counter(
        make_events_df(spark, [event(user_id=user) for user in users]), reads
    )
    EventStream(file_format, {"path": str(tmp_path)}).publish(events)
    assert spark.read.load(str(tmp_path), file_format).count() == 24
    assert [message.split()[0] for message in caplog.messages] == ["16"]
    # Range partitioning scans twice: once to sample timestamp bounds, once to shuffle the events.
    assert reads.value == 2 * len(users)


def test_stream_keyless_count_is_exact_with_skewed_partitions(spark, tmp_path, caplog):
    fields = ("string(id) AS event_id", "timestamp_seconds(id) AS timestamp")
    events = spark.range(0, 8000, 1, 8).selectExpr(
        *fields, "if(id < 900, 'u1', null) AS user_id"
    )
    EventStream("parquet", {"path": str(tmp_path)}).publish(events)
    assert [message.split()[0] for message in caplog.messages] == ["7100"]


def test_stream_assigns_ordered_sequence_numbers_to_keyed_messages(
    spark, awkward_dir, tmp_path
):
    events = store_events(spark, awkward_dir)
    EventStream("parquet", {"path": str(tmp_path)}).publish(events)
    published = [
        (
            int(row["shard_id"].removeprefix("shard-")),
            base64.b64decode(row["data"]).decode(),
        )
        for row in records(spark.read.parquet(str(tmp_path)).orderBy("sequence_number"))
    ]
    assert_same_rows(
        published, build_ordered_messages(events).select("shard", "message")
    )
    sort_keys = [
        (shard, json.loads(message)["timestamp"] or "") for shard, message in published
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("users", [[], [None, "", None]])
def test_stream_stays_empty_without_keyed_events(spark, tmp_path, caplog, users):
    events = make_events_df(
        spark, [event(user_id=user, timestamp=None) for user in users]
    )
    EventStream("parquet", {"path": str(tmp_path)}).publish(events)
    assert spark.read.parquet(str(tmp_path)).isEmpty()
    assert [message.split()[0] for message in caplog.messages] == (
        ["3"] if users else []
    )


def test_publish_spreads_duplicate_events_across_tasks(spark, tmp_path):
    fields = (
        "'e1' AS event_id",
        "'u1' AS user_id",
        "timestamp_seconds(0) AS timestamp",
    )
    duplicates = spark.range(0, 80_000, 1, 8).selectExpr(
        *fields, "md5(string(id)) AS session_id"
    )
    published = publish_events(duplicates, str(tmp_path / "out"))
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert published.count() == 80_000 and max(row_counts) <= 20_000
