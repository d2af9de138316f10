"""Tests for analytics on small event datasets with hand-calculated expected results."""

from __future__ import annotations

import base64
import json
from datetime import date

from footfall.insights import customers, journeys, marketing
from footfall.plans.transform import build_event_facts
from footfall.quality.health import lateness_profile
from footfall.quality.suites import DEFINITION_SCHEMA, validate_stored_suites
from footfall.reports import standard
from footfall.reports.trends import revenue_bridge
from footfall.session import create_literal_df
from tests.support import assert_same_rows, at, event, make_events_df


def purchase(user: str, time: str, **fields) -> dict:
    return event(user_id=user, timestamp=at(time), event_type="purchase", **fields)


def test_frequency_response_counts_untagged_purchases_only_after_first_ad(spark):
    def click(user: str, time: str) -> dict:
        return event(
            user_id=user, timestamp=at(time), event_type="ad_click", ad_campaign_id="c"
        )

    rows = [click("quick", "2024-03-01T12:00"), purchase("quick", "2024-03-01T12:05")]
    rows += [purchase("early", "2024-03-01T11:00"), click("early", "2024-03-01T12:00")]
    rows += [click("slow", f"2024-03-0{day}") for day in (1, 2, 2, 3)]
    rows += [purchase("slow", "2024-03-02"), purchase("slow", "2024-03-20")]
    response = marketing.frequency_response(make_events_df(spark, rows))
    assert_same_rows(response, [("c", 1, 2, 1, 1, 1 / 2), ("c", 2, 1, 1, 2, 2 / 3)])


def test_linear_attribution_splits_revenue_of_any_magnitude(spark):
    click_times = {
        "a": "2024-01-01",
        "b": "2024-01-02",
        "c": "2024-02-01",
        "d": "2024-03-01",
    }
    rows = [
        event(
            user_id="u",
            timestamp=at(time),
            event_type="ad_click",
            ad_campaign_id=campaign,
        )
        for campaign, time in click_times.items()
    ]
    revenues = {
        "2024-01-03": 4e200,
        "2024-02-02": 0.25,
        "2024-03-02": -3e12,
        "2024-03-03": 5e11,
    }
    rows += [purchase("u", time, revenue=revenue) for time, revenue in revenues.items()]
    expected = [
        ("a", 0.5, 2e200),
        ("b", 0.5, 2e200),
        ("c", 1.0, 0.25),
        ("d", 2.0, -2.5e12),
    ]
    assert_same_rows(
        marketing.linear_attribution(make_events_df(spark, rows)), expected
    )


def test_mean_revenue_rounds_half_cents_away_from_zero(spark):
    campaign_revenues = {
        "half": [0.145, 0.145, 0.145],
        "refund": [-2.01, 0.0],
        "large": [3e15, 1e15],
    }
    rows = [
        purchase("u", "2024-03-01", ad_campaign_id=campaign, revenue=revenue)
        for campaign, revenues in campaign_revenues.items()
        for revenue in revenues
    ]
    events = build_event_facts(make_events_df(spark, rows))
    report = standard.campaigns(events, date(2024, 3, 3), min_events=1)
    expected = [("half", 0.15), ("refund", -1.01), ("large", 2e15)]
    assert_same_rows(
        report.select("ad_campaign_id", "revenue_per_interaction"), expected
    )


def test_session_entry_point_is_first_event_of_any_type(spark):
    rows = [
        event(timestamp=at("2024-03-01T12:00"), event_type="wishlist", revenue=2.0),
        event(timestamp=at("2024-03-01T12:01"), event_type="purchase", revenue=5.0),
        event(timestamp=None, event_type="search", revenue=1.0),
        event(session_id="s2", timestamp=None, event_type=None),
    ]
    expected = [
        ("wishlist", None, "mobile", 1, 0.0, 1.0, 60.0, 8.0),
        (None, None, "mobile", 1, 1.0, 0.0, None, 0.0),
    ]
    assert_same_rows(journeys.entry_points(make_events_df(spark, rows)), expected)


def test_right_censored_buyer_does_not_lower_repeat_purchase_curve(spark):
    days = {
        "soon": ["01", "01", "03"],
        "later": ["01", "08"],
        "never": ["01"],
        "recent": ["06"],
    }
    rows = [purchase(user, f"2024-01-{day}") for user in days for day in days[user]]
    curve = customers.repeat_purchases(
        make_events_df(spark, rows), date(2024, 1, 1), date(2024, 1, 10)
    )
    assert_same_rows(
        curve, [("Toys", 2, 4, 1, 1 / 4), ("Toys", 7, 2, 1, 1 - 3 / 4 * 1 / 2)]
    )


def test_revenue_bridge_decomposes_change_into_traffic_conversion_and_order_value(
    spark,
):
    prior = [
        purchase("u", "2024-02-25", revenue=100.0),
        *[event(timestamp=at("2024-02-19"))] * 3,
    ]
    current = [*[purchase("u", "2024-02-26", revenue=50.0)] * 3, *[event()] * 5]
    bridge = revenue_bridge(make_events_df(spark, prior + current), date(2024, 3, 3))
    assert_same_rows(bridge, [("Toys", 100.0, 150.0, 100.0, 100.0, -150.0)])


def test_event_is_missed_only_when_it_exceeds_allowed_lateness(spark):
    body = {"timestamp": "2024-03-01T12:00:00", "event_type": "purchase", "revenue": 4}
    data = base64.b64encode(json.dumps(body).encode()).decode()
    arrival_times = ["11:00", "12:10", "12:11", "12:11", "14:00"]
    rows = [(time, at(f"2024-03-01T{time}"), data) for time in arrival_times]
    records = create_literal_df(
        spark, rows, "sequence_number string, arrived_at timestamp, data string"
    )
    expected = [(10, 2, 0.5, 2, 8.0), (60, 1, 0.25, 1, 4.0), (120, 0, 0.0, 0, 0.0)]
    assert_same_rows(lateness_profile(records, [10, 60, 120]), expected)


def test_ordered_funnel_requires_strictly_increasing_timestamps(spark):
    steps = ["page_view", "search", "add_to_cart", "purchase"]
    minutes = {"through": [0, 1, 3, 7], "tied": [0, 3, 3, 4], "backward": [5, 4, 6, 7]}
    rows = [
        event(
            session_id=session,
            event_type=step,
            timestamp=at(f"2024-03-01T12:0{minute}"),
        )
        for session in minutes
        for step, minute in zip(steps, minutes[session])
    ]
    expected = zip(
        [1, 2, 3, 4],
        steps,
        [3, 2, 1, 1],
        [None, 2 / 3, 0.5, 1.0],
        [None, 120.0, 120.0, 240.0],
    )
    assert_same_rows(journeys.ordered_funnel(make_events_df(spark, rows)), expected)


def test_cart_items_are_purchased_recovered_within_a_week_or_abandoned(spark):
    users = ["at once", "in time", "too late", "before"]
    rows = [
        event(user_id=user, event_type="add_to_cart", price=p)
        for user in users
        for p in (5, 7)
    ]
    rows += [
        purchase("at once", "2024-03-01T12:00"),
        purchase("before", "2024-03-01T11:59"),
    ]
    rows += [purchase("in time", "2024-03-08T12:00", session_id="s2")]
    rows += [purchase("too late", "2024-03-08T12:01", session_id="s2")]
    outcomes = journeys.cart_abandonment(make_events_df(spark, rows))
    assert_same_rows(outcomes, [("p1", 4, 1, 1, 2, 14.0, 0.5)])


def test_rfm_scores_use_fraction_of_buyers_ranked_strictly_lower(spark):
    rows = [
        purchase("a", "2024-03-03", revenue=1.0),
        purchase("b", "2024-03-01", revenue=9.0),
    ]
    rows += [purchase("c", "2024-03-01", revenue=2.0)] * 2 + [
        purchase("d", "2024-03-04")
    ]
    expected = [
        ("a", 0, 1, 1.0, 4, 1, 1),
        ("b", 2, 1, 9.0, 1, 1, 4),
        ("c", 2, 2, 4.0, 1, 4, 2),
    ]
    assert_same_rows(
        customers.rfm_scores(make_events_df(spark, rows), date(2024, 3, 3)), expected
    )


def test_rolling_active_users_counts_visit_for_seven_days(spark):
    visits = [("a", "01"), ("a", "01"), ("b", "01"), ("b", "07"), ("c", "09")]
    rows = [event(user_id=user, timestamp=at(f"2024-01-{day}")) for user, day in visits]
    daily = customers.rolling_active_users(
        make_events_df(spark, rows), date(2024, 1, 1), date(2024, 1, 9)
    )
    expected = [(1, 2, 2, 0, 0.5), (0, 1, 2, 0, 0.0), (1, 2, 3, 1, 1 / 3)]
    assert_same_rows(
        daily.filter("day(date) >= 7").sort("date").drop("date"), expected, ordered=True
    )


def test_stored_rules_report_passed_failed_or_invalid(spark):
    definitions = [
        (1, "ok", "between", "price", None, "10", None),
        (2, "bad", "in_set", "category", ["Toys"], None, None),
        (3, "odd", "not_null", "user_id", None, None, None),
        (4, "odd", "between", "category", None, "1", "2"),
    ]
    events = make_events_df(
        spark, [event(), event(price=None, category="toys"), event(category=None)]
    )
    results = validate_stored_suites(
        events, create_literal_df(spark, definitions, DEFINITION_SCHEMA)
    )
    expected = [(1, "ok", "passed", 2, 0, True), (2, "bad", "failed", 2, 1, False)]
    expected += [
        (3, "odd", "passed", 3, 0, False),
        (4, "odd", "invalid", None, None, False),
    ]
    assert_same_rows(results, expected)
