"""Helpers for building test inputs and comparing Spark results with DuckDB or plain Python."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from footfall.sinks.folders import Folder
from tests.awkward_data import EVENT_SCHEMA


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def event(**overrides: Any) -> dict[str, Any]:
    """Build a default page view event with the given field overrides."""
    defaults = {
        "event_id": "e1",
        "user_id": "u1",
        "session_id": "s1",
        "timestamp": at("2024-03-01T12:00"),
        "event_type": "page_view",
        "product_id": "p1",
        "category": "Toys",
        "price": 10.0,
        "device_type": "mobile",
        "location": None,
        "ad_campaign_id": None,
        "revenue": 0.0,
    }
    return {**defaults, **overrides}


def make_events_df(spark: SparkSession, events: Iterable[dict[str, Any]]) -> DataFrame:
    """Create an events DataFrame, including `received_at` if any event has that field."""
    events, schema = list(events), EVENT_SCHEMA
    if any("received_at" in row for row in events):
        schema = schema.append(pa.field("received_at", pa.timestamp("us", "UTC")))
    return spark.createDataFrame(pa.Table.from_pylist(events, schema))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
        return conn.sql(sql).to_arrow_table()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def records(result: DataFrame | pa.Table) -> list[dict[str, Any]]:
    """Convert a result to a list of dictionaries, normalizing timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_tuples(result: DataFrame | pa.Table | Iterable[Sequence[Any]]) -> list[tuple]:
    """Convert a result to a list of tuples, preserving row order."""
    if isinstance(result, (DataFrame, pa.Table)):
        return [tuple(row.values()) for row in records(result)]
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple[str, list[str]]:
    exact = [value for value in row if not isinstance(value, float)]
    rounded = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]
    return repr(exact), rounded


def _values_match(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: Any, expected: Any, ordered: bool = False, tolerance: float = 1e-9
):
    """Assert that two results contain the same rows, comparing floats within `tolerance`."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual_rows = to_tuples(actual)
    expected_rows = to_tuples(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ):
            raise AssertionError(f"Got {actual_row}, expected {expected_row}")
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run an action and return the total size in bytes of the new shuffle files left on disk."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(name) for name in disk_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - files_before:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing `counter` each time a job reads one."""

    def increment_counter() -> bool:
        counter.add(1)
        return True

    return df.filter(udf(increment_counter, "boolean").asNondeterministic()())


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    """Write text files, keyed by relative path, under `base_dir` and return that directory."""
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text, encoding="utf-8")
    return str(base_dir)


class Stopped(Exception):
    """Raised to simulate termination of a job's process."""


@contextmanager
def stopped_at(table_name: str, published: bool = False) -> Iterator[None]:
    """Inject and expect a crash on the next load into a table, before or after it is published."""
    original_rename = Folder.rename

    def failing_rename(folder: Folder, name: str, new_name: str) -> None:
        is_target = folder.path.endswith(f"/{table_name}")
        if published or not is_target:
            original_rename(folder, name, new_name)
        if is_target:
            raise Stopped("Stopped for the test")

    with patch.object(Folder, "rename", failing_rename), pytest.raises(
        Exception, match="Stopped for"
    ):
        yield
