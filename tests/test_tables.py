"""Tests for append-only tables, mutable tables and the warehouse catalog."""

from __future__ import annotations

import random
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit, repeat

from footfall.operators import screening
from footfall.session import create_literal_df
from footfall.sinks.current import CurrentTable
from footfall.sinks.folders import Folder
from footfall.sinks.tables import Table
from footfall.sinks.warehouse import Warehouse
from tests.support import assert_same_rows, stopped_at

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def create_dated_df(spark, *rows):
    return create_literal_df(spark, rows, "date date, name string")


def test_append_is_idempotent_per_load_id_after_reopening(spark, tmp_path):
    Table(spark, str(tmp_path)).append(create_dated_df(spark, (MONDAY, "a")), "first")
    reopened = Table(spark, str(tmp_path))
    assert (
        reopened.append(create_dated_df(spark, (MONDAY, "b"), (MONDAY, "c")), "first")
        == 1
    )
    reopened.append(create_dated_df(spark, (None, "d")), "second")
    assert_same_rows(
        reopened.read_with_load_ids(), [(MONDAY, "a", "first"), (None, "d", "second")]
    )


def test_plain_parquet_reader_sees_only_committed_loads(spark, tmp_path):
    table = Table(spark, str(tmp_path / "things"), "date")
    table.append(create_dated_df(spark, (MONDAY, "old")), "first")
    with stopped_at("things"):
        table.append(create_dated_df(spark, (MONDAY, "new")), "second / later")
    assert_same_rows(spark.read.parquet(table.path), [("old", "first", MONDAY)])
    table.append(create_dated_df(spark, (MONDAY, "new")), "second / later")
    assert_same_rows(
        spark.read.parquet(table.path).select("load_id"), zip(table.load_ids())
    )


def things(warehouse):
    return CurrentTable(warehouse, "things", "date date, name string", "date")


def read_catalog_table(warehouse):
    return warehouse.spark.sql(f"SELECT date, name FROM {warehouse.database}.things")


def test_replace_can_empty_partition_without_deleting_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "with space"), "replaced_dates")
    things(warehouse).replace(
        create_dated_df(spark, (MONDAY, "a"), (TUESDAY, "b"), (None, "c"))
    )
    files_before = set(tmp_path.rglob("*"))
    assert (
        things(warehouse).replace(
            create_dated_df(spark, (None, "d")), ["date=2024-01-02"]
        )
        == 1
    )
    assert_same_rows(read_catalog_table(warehouse), [(MONDAY, "a"), (None, "d")])
    assert files_before < set(tmp_path.rglob("*"))

    spark.sql("DROP TABLE replaced_dates.things")
    assert_same_rows(things(warehouse).read(), [(MONDAY, "a"), (None, "d")])


@pytest.mark.parametrize("published", [False, True])
def test_interrupted_change_is_applied_exactly_once_on_retry(
    spark, warehouse, published
):
    def double_names():
        table = things(warehouse)
        table.replace(
            table.read().withColumn("name", repeat("name", 2)), change_id="double"
        )

    things(warehouse).replace(create_dated_df(spark, (MONDAY, "a")))
    with stopped_at("things", published):
        double_names()
    assert_same_rows(read_catalog_table(warehouse), [(MONDAY, "a")])
    for _ in range(2):
        double_names()
        assert_same_rows(read_catalog_table(warehouse), [(MONDAY, "aa")])


def test_opening_table_does_not_scan_version_history(spark, warehouse):
    for name in "abc":
        things(warehouse).replace(create_dated_df(spark, (MONDAY, name)))
    with patch.object(Folder, "matching") as mock_list, patch.object(
        Folder, "read_text"
    ) as mock_read:
        assert_same_rows(things(warehouse).read(), [(MONDAY, "c")])
    assert not mock_list.called and not mock_read.called


@pytest.mark.parametrize("date_column", [None, "date"])
def test_empty_load_preserves_schema(spark, tmp_path, date_column):
    table = Table(spark, str(tmp_path / "with space"), date_column)
    with pytest.raises(FileNotFoundError):
        table.read()
    empty_df = (
        create_dated_df(spark, (MONDAY, "a"))
        .repartition(2)
        .filter("name = 'b'")
        .distinct()
    )
    assert table.append(empty_df, "empty") == 0
    assert (table.read().dtypes, table.read().count()) == (empty_df.dtypes, 0)
    table.append(create_dated_df(spark, (MONDAY, "a")), "filled")
    assert_same_rows(table.read(), [(MONDAY, "a")])


def test_register_adds_partitions_of_each_load_to_catalog(spark, warehouse):
    table = warehouse.table("things", "date")
    for load_id, day in {"first": MONDAY, "2024-01-02": TUESDAY, "a b": None}.items():
        table.append(create_dated_df(spark, (day, load_id)), load_id)
        warehouse.register(table, load_id)
    assert_same_rows(
        read_catalog_table(warehouse),
        [(MONDAY, "first"), (TUESDAY, "2024-01-02"), (None, "a b")],
    )


def test_register_rejects_table_name_owned_by_another_warehouse(
    spark, warehouse, tmp_path
):
    other_warehouse = Warehouse(spark, str(tmp_path), warehouse.database)
    for target in (warehouse, other_warehouse):
        target.table("things").append(
            create_dated_df(spark, (MONDAY, target.path)), "first"
        )
    warehouse.register(warehouse.table("things"))
    with pytest.raises(ValueError, match="already names"):
        other_warehouse.register(other_warehouse.table("things"))


def test_upsert_is_correct_with_saturated_prefilter(spark, warehouse, monkeypatch):
    monkeypatch.setattr(screening, "SCREEN_ROW_BITS", 1)
    monkeypatch.setattr("footfall.sinks.current._SMALL_FILE_BYTES", 0)
    table = CurrentTable(
        warehouse, "keyed", "id long, batch int", {"part": lit(0)}, ["id"]
    )
    table.upsert(spark.range(1000).withColumn("batch", lit(0)))
    table.upsert(spark.range(0, 1000, 20).selectExpr("int(id) AS id", "1 AS batch"))
    assert_same_rows(table.read(), [(n, int(n % 20 == 0)) for n in range(1000)])


def test_upserts_match_dict_semantics_and_rewrite_only_affected_buckets(
    spark, warehouse
):
    rng = random.Random(1)
    keys = [None, *range(30)]
    expected = {}
    partitioning = {"bucket": warehouse.key_bucket("key")}
    table = CurrentTable(
        warehouse, "keyed", "key int, batch int", partitioning, ["key"]
    )
    for batch, batch_size in enumerate([30, 3, 1, 25, 4]):
        changes = [
            (key, batch, rng.random() < 0.3) for key in rng.sample(keys, batch_size)
        ]
        files_before = set(table.read().inputFiles())
        table.upsert(
            create_literal_df(spark, changes, "key int, batch int, withdrawn boolean")
        )
        expected.update(
            {key: None if is_deleted else batch for key, _, is_deleted in changes}
        )
        assert_same_rows(
            table.read(), [row for row in expected.items() if row[1] is not None]
        )
        assert len(files_before - set(table.read().inputFiles())) <= batch_size
