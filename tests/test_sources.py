"""Tests for reading source files and crawling the data lake. Malformed inputs are intentional."""

from __future__ import annotations

import base64
import json
import logging
from pathlib import Path

from footfall.session import create_literal_df
from footfall.sources import exports
from footfall.sources.catalog import Crawler
from tests.support import assert_same_rows, at, event, write_files

HOUR_PARTITION_PREFIX = "year=2024/month=03/day=01/hour="


def test_reads_exports_and_logs_unreadable_files(spark, tmp_path, caplog):
    batch = json.dumps([{"user_id": "u1"}, {"location": {"city": "Here"}}], indent=2)
    input_dir = write_files(
        tmp_path / "in", {"day/good.json": batch, "day/cut.json": batch[:-5]}
    )
    files = exports.read_exports(spark, input_dir)
    events = exports.parse_export_events(files).select("position", "user_id", "city")
    assert_same_rows(events, [(1, "u1", None), (2, None, "Here")])

    exports.report_unreadable_exports(files, str(tmp_path / "unreadable"))
    assert "cut.json" in caplog.text and "good.json" not in caplog.text


def test_crawler_evolves_schema_without_dropping_columns(
    spark, warehouse, tmp_path, caplog
):
    def write_and_crawl(day: str, hour: str, body: str) -> None:
        write_files(tmp_path, {f"{HOUR_PARTITION_PREFIX}{hour}/1.json": body})
        objects = create_literal_df(
            spark, [(at(day), body)], "modified_at timestamp, body string"
        )
        Crawler(warehouse, str(tmp_path)).crawl(objects)

    write_and_crawl(
        "2024-03-01", "09", '{"depth": 1, "old": true, "place": {"city": "Here"}}'
    )
    assert dict(warehouse.read("raw_events").dtypes)["depth"] == "bigint"
    warehouse.set_properties("raw_events", {"team": "growth"})
    warehouse.alter(
        "raw_events", "ADD PARTITION (year = 1999, month = 1, day = 1, hour = 0)"
    )

    with caplog.at_level(logging.WARNING):
        write_and_crawl(
            "2024-03-02", "10", '{"depth": 0.5, "place": {"zip": 7}, "tags": ["a"]}'
        )
    write_and_crawl(
        "2024-03-02", "10", '{"depth": 0.5, "place": {"zip": 7}, "tags": ["a"]}'
    )

    table = warehouse.read("raw_events").select(
        "hour", "depth", "old", "place.*", "tags"
    )
    assert_same_rows(
        table, [(9, 1.0, True, "Here", None, None), (10, 0.5, None, None, 7, ["a"])]
    )
    assert "old missing" in caplog.text and "place.city missing" in caplog.text
    counts = Crawler(warehouse, str(tmp_path)).fields().select("field_path", "objects")
    assert dict(counts.collect())["depth"] == 2
    assert len(list(Path(tmp_path).rglob("*.json"))) == 2
    assert warehouse.property_of("raw_events", "team") == "growth"
    assert "year=1999/month=1/day=1/hour=0" in warehouse.partitions("raw_events")
