"""Check each query that has a SQL file of the same name against DuckDB's result for that SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

import footfall
from footfall.cli import ready_made_queries
from footfall.operators import skew, windows
from footfall.statements import statement
from tests.support import assert_same_rows, run_sql

SORTED_REPORTS = {
    "report_daily",
    "report_top_products",
    "report_segments",
    "report_campaigns",
    "report_devices",
    "report_hourly",
    "report_funnel",
}

QUERIES = ready_made_queries()

SQL_FILE_QUERIES = [
    (path.parents[1].name, path.stem)
    for path in sorted(Path(footfall.__file__).parent.glob("*/sql/*.sql"))
    if path.stem in QUERIES
]


@pytest.mark.parametrize(("package", "name"), SQL_FILE_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, package, name):
    expected = run_sql(statement(package, name), data_dir)
    actual = QUERIES[name](spark, data_dir)
    assert_same_rows(actual, expected, ordered=name in SORTED_REPORTS)


@pytest.mark.parametrize(
    ("package", "name"),
    [
        ("insights", "funnel_ordered"),
        ("insights", "event_transitions"),
        ("insights", "top_journeys"),
        ("insights", "cart_abandonment"),
        ("insights", "attribution_last_click"),
        ("insights", "attribution_linear"),
        ("insights", "ad_click_bursts"),
        ("plans", "product_price_history"),
    ],
)
def test_query_matches_reference_sql_with_many_hot_keys(
    spark, awkward_dir, monkeypatch, package, name
):
    monkeypatch.setattr(skew, "HOT_ROWS", 7)
    monkeypatch.setattr(windows, "SLICE_ROW_BITS", 2)
    expected = run_sql(statement(package, name), awkward_dir)
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)
