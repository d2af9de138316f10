"""Tests for report edge cases, query plans and publishing."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from footfall.plans.transform import build_event_facts
from footfall.reports import queries, standard, trends
from footfall.reports.refresh import refresh_reports
from tests.support import (
    assert_same_rows,
    at,
    event,
    make_events_df,
    get_executed_plan,
    to_tuples,
)

AS_OF = date(2024, 3, 3)


def facts(spark, rows):
    return build_event_facts(make_events_df(spark, rows))


def test_lookback_window_includes_start_date_and_has_no_upper_bound(spark):
    times = [
        "2024-02-24T23:59:59.999999",
        "2024-02-25T00:00",
        "2024-03-03T12:00",
        "2025-01-01",
    ]
    events = facts(
        spark, [event(timestamp=at(time)) for time in times] + [event(timestamp=None)]
    )
    dates = [row.date for row in standard.daily(events, AS_OF, days=7).collect()]
    assert dates == [date(2025, 1, 1), date(2024, 3, 3), date(2024, 2, 25)]


def test_as_of_date_defaults_to_today(spark):
    events = facts(
        spark, [event(), event(timestamp=datetime.now(UTC), event_type="purchase")]
    )
    [row] = standard.daily(events).collect()
    assert (row.total_purchases, row.conversion_rate_pct) == (1, None)


def test_top_products_breaks_revenue_ties_by_product_id_with_nulls_last(spark):
    revenues = [
        ("b", 0.1),
        ("b", 0.2),
        ("a", 0.3),
        (None, 0.3),
        ("c", None),
        ("d", -1.0),
    ]
    events = facts(
        spark, [event(product_id=product, revenue=value) for product, value in revenues]
    )
    ranked = [row.product_id for row in standard.top_products(events, AS_OF).collect()]
    assert ranked == ["a", "b", None, "d", "c"]


def test_revenue_per_interaction_rounds_exact_halves_away_from_zero(spark):
    revenues = {
        "up": [1.0, 1.01],
        "down": [-0.28, -0.01],
        "none": [None, None],
        "huge": [1e15, 1e15],
    }
    rows = [
        event(ad_campaign_id=name, revenue=value)
        for name in revenues
        for value in revenues[name]
    ]
    report = standard.campaigns(
        facts(spark, [*rows, event(ad_campaign_id="small")]), AS_OF, 30, 2
    )
    assert to_tuples(report.select("ad_campaign_id", "revenue_per_interaction")) == [
        ("huge", 1e15),
        ("up", 1.01),
        ("down", -0.15),
        ("none", None),
    ]


def test_empty_input_returns_null_funnel_metrics_and_empty_cube(spark):
    empty_df = facts(spark, [])
    labels = ["Page View", "Search", "Add to Cart", "Purchase"]
    assert to_tuples(standard.funnel(empty_df, AS_OF)) == [
        (label, None, None) for label in labels
    ]
    assert trends.revenue_cube(empty_df).isEmpty()


@pytest.mark.parametrize(
    "report",
    [
        queries.report_daily,
        queries.report_top_products,
        queries.report_campaigns,
        queries.report_devices,
        queries.report_hourly,
        queries.report_funnel,
    ],
)
def test_report_scans_once_with_predicate_pushdown_and_column_pruning(
    spark, samples, report
):
    plan = get_executed_plan(report(spark, str(samples / "sf0.01")))
    [scan] = [line for line in plan.splitlines() if "FileScan" in line]
    assert "GreaterThanOrEqual(timestamp" in scan
    assert "event_id" not in scan and "location#" not in scan


def test_refresh_overwrites_only_its_as_of_date(spark, warehouse):
    events = warehouse.table("events", "date")

    def load_and_refresh(load_id: str, as_of: date) -> None:
        events.append(facts(spark, [event(user_id=load_id)]), load_id)
        warehouse.register(events)
        refresh_reports(warehouse, as_of)

    load_and_refresh("first", date(2024, 3, 2))
    load_and_refresh("second", AS_OF)
    load_and_refresh("third", AS_OF)

    published = warehouse.read("report_daily").select("as_of", "daily_active_users")
    assert_same_rows(published, [(date(2024, 3, 2), 1), (AS_OF, 3)])
    plan = get_executed_plan(standard.daily(warehouse.read("events"), AS_OF))
    assert "2024-02-02" in plan.split("PartitionFilters: [")[1].split("]")[0]
