"""Edge-case tests for data quality rules, stored validation suites and drift metrics."""

from __future__ import annotations

import json
import math
from pathlib import Path

import pytest

from footfall.quality import drift, quarantine
from footfall.quality.files import validate_exports
from footfall.quality.history import ValidationHistory
from footfall.quality.rules import STANDARD_RULES, InRange, InSet, NotNull
from footfall.quality.suites import SuiteStore
from tests.support import (
    assert_same_rows,
    at,
    event,
    make_events_df,
    stopped_at,
    to_tuples,
    write_files,
)


def test_rules_handle_boundary_values(spark, warehouse):
    passing = [
        event(price=0.0, event_id="", timestamp=at("2024-01-01")),
        event(price=10_000.0, event_type=None, device_type=None, revenue=None),
        event(price=math.nan, revenue=math.nan),
    ]
    failing = {
        "price_in_range,user_id_not_null": event(price=-0.01, user_id=None),
        "price_in_range,revenue_in_range": event(price=math.inf, revenue=-0.01),
        "device_type_in_set,event_type_in_set": event(
            device_type="Mobile", event_type=""
        ),
        "timestamp_in_range": event(timestamp=at("2023-12-31T23:59:59.999999")),
        "event_id_not_null,timestamp_not_null": event(timestamp=None, event_id=None),
    }
    quarantined_df = quarantine.quarantine(
        make_events_df(spark, [*passing, *failing.values()]), warehouse, "a"
    )
    assert sorted(row.broken_rules for row in quarantined_df.collect()) == sorted(
        failing
    )
    assert_same_rows(
        warehouse.read(quarantine.CLEAN_EVENTS), make_events_df(spark, passing)
    )


def test_interrupted_release_resumes_and_moves_only_repairable_events(spark, warehouse):
    repairable = event(event_type=" Search", device_type="TABLET")
    unrepairable = [event(event_type="SEARCH", price=-1.0), event(device_type="tv")]
    quarantined_df = quarantine.quarantine(
        make_events_df(spark, [repairable, *unrepairable]), warehouse, "start"
    )
    still_quarantined = to_tuples(quarantined_df.filter("device_type != 'TABLET'"))
    with stopped_at(quarantine.QUARANTINED_EVENTS):
        quarantine.release(warehouse, "release")

    repaired_df = make_events_df(
        spark, [event(event_type="search", device_type="tablet")]
    )
    for _ in range(2):
        assert_same_rows(quarantine.release(warehouse, "release"), repaired_df)
    assert_same_rows(warehouse.read(quarantine.CLEAN_EVENTS), repaired_df)
    assert_same_rows(warehouse.read(quarantine.QUARANTINED_EVENTS), still_quarantined)

    quarantine.quarantine(
        make_events_df(spark, [repairable]), warehouse, "later: one more"
    )
    quarantine.release(warehouse, "release")
    assert_same_rows(quarantine.release(warehouse, "another release"), repaired_df)
    assert_same_rows(warehouse.read(quarantine.QUARANTINED_EVENTS), still_quarantined)


def test_history_tracks_rule_status_and_renders_latest_deliveries(
    spark, warehouse, tmp_path
):
    def record_deliveries(categories: dict[int, str]) -> None:
        rows = [
            event(category=c, received_at=at(f"2024-03-0{d}"))
            for d, c in categories.items()
        ]
        history.record(make_events_df(spark, rows))

    rules = [InSet("category", ("<Toys>",)), InRange("price", 0, 99)]
    history = ValidationHistory(warehouse, rules)
    record_deliveries({4: "<Toys>", 5: "other", 6: "other"})
    record_deliveries({6: "<Toys>"})
    changes = (
        history.read().dropna(subset="change").select("rule", "delivery_date", "change")
    )
    assert [
        (rule, day.day, change) for rule, day, change in sorted(changes.collect())
    ] == [
        ("category_in_set", 5, "broke"),
        ("category_in_set", 6, "recovered"),
    ]

    page = Path(
        history.write_page(str(tmp_path), deliveries=2).removeprefix("file:")
    ).read_text()
    assert "one of: &lt;Toys&gt;</td><td>failed: 1 of 1</td><td>passed</td>" in page
    assert "price is at least 0 and at most 99" in page
    assert "2024-03-05" in page and "2024-03-04" not in page


def test_saved_suite_round_trips_and_overwrites_by_name(spark, tmp_path):
    store = SuiteStore(spark, str(tmp_path))
    schema = make_events_df(spark, []).schema
    store.save("finance / eu", [NotNull("price")])
    store.save("other", [NotNull("location.city")])
    store.save("finance / eu", STANDARD_RULES)
    assert store.load("finance / eu", schema) == list(STANDARD_RULES)
    assert store.load("other", schema) == [NotNull("location.city")]


def test_export_files_are_validated_against_saved_suite(spark, tmp_path):
    # Intentionally malformed: b.json has a price of the wrong type and c.json is truncated.
    files = {
        "a.json": json.dumps([{"price": 3}]),
        "b.json": '[{"price": "3"}]',
        "c.json": "[{",
    }
    store = SuiteStore(spark, str(tmp_path / "suites"))
    store.save("prices", [NotNull("price"), InRange("price", 1, 5)])
    results = validate_exports(
        spark, write_files(tmp_path / "in", files), store, "prices", None
    )
    assert {Path(row[0]).name: row[1:] for row in results.collect()} == {
        "a.json": (1, 2, 0, "", True),
        "b.json": (1, 2, 1, "price_in_range", False),
        "c.json": (None, None, None, None, False),
    }


def test_drift_metrics_edge_cases(spark):
    current = [
        event(price=1.0, category="new"),
        event(price=math.nan, event_type="search"),
    ]
    current[1]["category"] = None
    baseline = make_events_df(spark, [event(price=-4.0)]).drop("device_type")
    assert_same_rows(
        drift.drift_metrics(make_events_df(spark, current), baseline),
        [
            ("price_drift_pct", -125.0),
            ("revenue_drift_pct", None),
            ("event_type_kl_divergence", 0.5 * math.log(0.5)),
        ],
    )


def test_drift_with_empty_baseline_or_no_comparable_columns(spark):
    events = make_events_df(spark, [event()])
    empty_df = make_events_df(spark, [])
    null_metrics = [("price_drift_pct", None), ("revenue_drift_pct", None)]
    assert_same_rows(drift.drift_metrics(events, empty_df), null_metrics)
    assert drift.drift_metrics(events, events.select("user_id")).isEmpty()


def test_distribution_drift_is_detected_when_means_are_equal(spark):
    narrow = make_events_df(
        spark, [event(price=price) for price in (5.0, 5.0, 5.0, 5.0)]
    )
    wide = make_events_df(spark, [event(price=price) for price in (1.0, 5.0, 5.0, 9.0)])
    assert dict(to_tuples(drift.drift_metrics(narrow, wide)))["price_drift_pct"] == 0
    for df_pair in ((narrow, wide), (wide, narrow)):
        distances = drift.distribution_drift(*df_pair).select(
            "column_name", "ks_distance"
        )
        assert dict(distances.collect()) == {"price": 0.25, "revenue": 0.0}
