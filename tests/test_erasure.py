"""Test user erasure by checking both the tables and their underlying data files."""

from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull, lit

from footfall.cli import main
from footfall.plans.erasure import LAKE, ErasableTables
from footfall.plans.transform import EVENTS, PRODUCT_METRICS, build_warehouse_tables
from footfall.schema import EVENT_COLUMNS, EVENT_FIELDS
from footfall.session import create_literal_df
from footfall.sinks.current import CurrentTable
from tests.support import assert_same_rows

FIRST = datetime(2024, 3, 1, 23, tzinfo=UTC)
SECOND = datetime(2024, 3, 2, tzinfo=UTC)

# The users and the truncated JSON body are synthetic test data.
OBJECTS = [
    ("a.json", FIRST, '{"user_id": "\\u0061nn"}'),
    ("b.json", FIRST, '{\n "user_id": "bob", "note": "ann"}'),
    ("c.json", FIRST, '{"user_id": "ann"'),
    ("d.json", SECOND, '{"user_id": "cy"}'),
]
PURCHASES = [
    ("ann", FIRST, "pen", 4.0, 4.0),
    ("ann", FIRST, "pen", 4.0, 4.0),
    ("bob", FIRST, "pen", 1.0, 1.0),
    ("Ann", FIRST, "ink", 2.0, None),
    ("cy", SECOND, "pen", 8.0, 8.0),
    ("ann", None, None, 16.0, 16.0),
    (None, None, None, 32.0, 32.0),
]


@pytest.fixture
def objects(spark):
    return create_literal_df(
        spark, OBJECTS, "object_key string, modified_at timestamp, body string"
    )


@pytest.fixture
def raw(spark):
    schema = "user_id string, timestamp timestamp, product_id string, price double, revenue double"
    df = create_literal_df(spark, PURCHASES, schema).withColumn(
        "event_type", lit("purchase")
    )
    missing = [name for name in EVENT_FIELDS if name not in df.columns]
    return df.withColumns(
        {name: lit(None).cast(EVENT_COLUMNS[name]) for name in missing}
    )


@pytest.fixture
def stored(warehouse, objects, raw):
    tables = ErasableTables(warehouse)
    tables.start_from(objects, raw)
    return tables


def make_user_ids_df(spark, *user_ids):
    return create_literal_df(
        spark, [(user_id,) for user_id in user_ids], "user_id string"
    )


def find_files_with_user(user_id, base_dir):
    files = Path(base_dir.removeprefix("file:")).rglob("*.parquet")
    data_by_file = {file: pq.ParquetFile(file).read().to_pydict() for file in files}
    return [
        file
        for file, columns in data_by_file.items()
        if user_id in columns.get("user_id", [])
    ]


def assert_users_erased(tables, raw_df, *user_ids):
    remaining_df = raw_df.filter(isnull("user_id") | ~col("user_id").isin(*user_ids))
    for name, expected in build_warehouse_tables(remaining_df).items():
        assert_same_rows(tables.tables[name].read(), expected)


def test_erase_removes_users_from_all_tables_and_files(spark, warehouse, stored, raw):
    report = stored.erase(make_user_ids_df(spark, "ann", "cy", "ann", None, "unknown"))
    day1, day2 = date(2024, 3, 1), date(2024, 3, 2)
    expected = [("lake", day1, 3, 2, None), ("lake", day2, 1, 0, None)]
    for table, day1_count, null_date_count in [
        (EVENTS, 4, 2),
        ("session_metrics", 3, 2),
    ]:
        expected += [
            (table, day1, day1_count, 2, 1.0),
            (table, None, null_date_count, 1, 32.0),
        ]
    expected += [
        (PRODUCT_METRICS, day1, 2, 2, 1.0),
        (PRODUCT_METRICS, None, 1, 1, 32.0),
    ]
    expected += [(table, day2, 1, 0, None) for table in build_warehouse_tables(raw)]
    assert_same_rows(report.accounts, expected)
    assert_same_rows(report.unchecked, [("c.json",)])
    assert_same_rows(
        stored.tables[LAKE].read().select("body"), [o[2:] for o in OBJECTS[1:3]]
    )
    assert_users_erased(stored, raw, "ann", "cy")
    assert report.leftovers == find_files_with_user("ann", warehouse.path) == []
    assert find_files_with_user("bob", warehouse.path)


def test_erase_is_incremental_and_idempotent(spark, stored, raw):
    stored.erase(make_user_ids_df(spark, "cy"))
    stored.erase(make_user_ids_df(spark, "ann"))
    rerun_report = stored.erase(make_user_ids_df(spark, "ann", "cy"))
    assert rerun_report.accounts.filter("rows_before != rows_after").isEmpty()
    assert_users_erased(stored, raw, "ann", "cy")


def test_retry_completes_interrupted_erasure_and_reports_stale_directories(
    spark, warehouse, stored, raw, monkeypatch
):
    original_replace = CurrentTable.replace

    def fail_on_events_table(table, *args):
        if table.name == EVENTS:
            raise InterruptedError
        return original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CurrentTable, "replace", fail_on_events_table)
        stored.erase(make_user_ids_df(spark, "ann"))
    reopened_tables = ErasableTables(warehouse)
    report = reopened_tables.erase(make_user_ids_df(spark, "ann"))
    assert_users_erased(reopened_tables, raw, "ann")
    dirs_with_user = {
        f"file:{file.parent}" for file in find_files_with_user("ann", warehouse.path)
    }
    stale_product_dirs = {
        path for path in report.leftovers if f"/{PRODUCT_METRICS}/" in path
    }
    assert (
        dirs_with_user and dirs_with_user == set(report.leftovers) - stale_product_dirs
    )
    assert len(stale_product_dirs) == 4
    assert all(Path(path.removeprefix("file:")).exists() for path in report.leftovers)


def test_erase_requires_all_tables_to_be_populated(spark, warehouse):
    with pytest.raises(RuntimeError, match="Fill all places"):
        ErasableTables(warehouse).erase(make_user_ids_df(spark, "ann"))


def test_erase_command_fails_when_stale_directories_remain(
    spark, objects, raw, tmp_path, capsys
):
    inputs = {
        "lake": objects,
        "raw": raw,
        "ann": make_user_ids_df(spark, "ann"),
        "cy": make_user_ids_df(spark, "cy"),
    }
    for name, df in inputs.items():
        df.write.parquet(f"{tmp_path}/{name}")
    command = "erase {0}/lake {0}/raw {0}/{1} {0}/kept --database cli_erase"
    assert main(command.format(tmp_path, "ann").split(), spark) == 0
    assert main(command.format(tmp_path, "cy").split(), spark) == 1
    assert "kept/events/_v1/date=2024-03-02" in capsys.readouterr().out
