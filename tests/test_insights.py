"""Test analyses not expressible in SQL against brute-force results or documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise
from operator import itemgetter

import pytest

from footfall.insights import journeys, marketing, queries, summaries
from footfall.sources.dataset import store_events
from footfall.statements import statement
from tests.brute_force import absorption_probability, dense_page_rank
from tests.support import (
    assert_same_rows,
    event,
    make_events_df,
    records,
    run_sql,
    to_tuples,
)


def group_events(events, key):
    groups = defaultdict(list)
    for row in events:
        groups[row[key]].append(row)
    return groups


def week_start(ts):
    return ts.date() - timedelta(days=ts.weekday())


def test_navigation_rank_matches_dense_page_rank(spark, data_dir):
    predicate = "event_type = 'page_view' AND session_id != ''"
    events_df = store_events(spark, data_dir)
    views = records(
        events_df.filter(predicate).dropna(subset=["product_id", "timestamp"])
    )
    edges = Counter()
    for rows in group_events(views, "session_id").values():
        path = [
            product
            for _, product in sorted((r["timestamp"], r["product_id"]) for r in rows)
        ]
        edges.update(edge for edge in pairwise(path) if edge[0] != edge[1])
    scores = dense_page_rank(sorted({row["product_id"] for row in views}), edges)
    out_degree, in_degree = (
        Counter(edge[end] for edge in edges.elements()) for end in (0, 1)
    )
    expected = [
        (node, in_degree[node], out_degree[node], score)
        for node, score in scores.items()
    ]
    assert_same_rows(queries.product_navigation_rank(spark, data_dir), expected)


def test_markov_attribution_matches_brute_force_removal_effects(spark, data_dir):
    predicate = "event_type = 'purchase' OR event_type = 'ad_click' AND ad_campaign_id IS NOT NULL"
    events_df = store_events(spark, data_dir)
    touchpoints = records(
        events_df.filter(predicate).dropna(subset=["user_id", "timestamp"])
    )
    start, converted, lost = range(3)
    edges, journey_counts = Counter(), Counter()
    for rows in group_events(touchpoints, "user_id").values():
        ordered = sorted(
            (r["timestamp"], r["event_type"], r["ad_campaign_id"] or "") for r in rows
        )
        runs = [
            (kind, [row[2] for row in run])
            for kind, run in groupby(ordered, itemgetter(1))
        ]
        for i, (kind, campaigns) in enumerate(runs, start=1):
            if kind == "ad_click":
                edges.update(
                    pairwise([start, *campaigns, converted if i < len(runs) else lost])
                )
                journey_counts.update(set(campaigns))

    base = absorption_probability(edges, start, converted)
    removed = {
        c: absorption_probability(edges, start, converted, c) for c in journey_counts
    }
    expected = [
        (c, n, base, removed[c], 1 - removed[c] / base)
        for c, n in journey_counts.items()
    ]
    assert_same_rows(
        queries.attribution_markov(spark, data_dir), expected, tolerance=1e-6
    )


def test_markov_attribution_without_any_purchase(spark):
    clicks_df = make_events_df(
        spark, [event(event_type="ad_click", ad_campaign_id="c1")]
    )
    assert to_tuples(marketing.markov_attribution(clicks_df)) == [
        ("c1", 1, 0.0, 0.0, None)
    ]


def test_linear_attribution_propagates_nan_revenue(spark):
    rows = [
        row
        for name, revenue in {"odd": math.nan, "plain": 3.0}.items()
        for row in (
            event(user_id=name, event_type="ad_click", ad_campaign_id=name),
            event(user_id=name, event_type="purchase", revenue=revenue),
        )
    ]
    attribution_df = marketing.linear_attribution(make_events_df(spark, rows))
    assert_same_rows(attribution_df, [("odd", 1.0, math.nan), ("plain", 1.0, 3.0)])


@pytest.mark.parametrize(("count", "long_journey"), [(50, 2), (6, 1)])
def test_top_journeys_ranking_includes_long_journeys(
    spark, samples, count, long_journey
):
    data_dir = str(samples / "sf0.001")
    top_fifty_sql = statement("insights", "top_journeys")
    expected = run_sql(f"FROM ({top_fifty_sql}) WHERE rank <= {count}", data_dir)
    result_df = journeys.top_journeys(
        store_events(spark, data_dir), count, long_journey
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("data_dir", ["awkward", "sf0.1"], indirect=True)
def test_approx_active_users_are_within_five_percent(spark, data_dir):
    users = defaultdict(list)
    events_df = store_events(spark, data_dir)
    for user, ts in to_tuples(events_df.select("user_id", "timestamp").dropna()):
        day = ts.date()
        starts = {
            "day": day,
            "week": week_start(ts),
            "month": day.replace(day=1),
            "all": None,
        }
        for period in starts.items():
            users[period].append(user)

    estimates = queries.approx_active_users(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(users.keys())
    for grain, start, events_df, estimate in estimates:
        exact = len(set(users[grain, start]))
        assert events_df == len(users[grain, start])
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_sketch_counts_empty_user_id(spark):
    sketches = summaries.daily_user_sketches(
        make_events_df(spark, [event(user_id="")] * 2)
    )
    assert {
        row.users for row in summaries.active_users_from_sketches(sketches).collect()
    } == {1}


def test_session_quantiles_are_within_rank_error_bounds(spark, data_dir):
    valid_df = store_events(spark, data_dir).filter(
        "session_id != '' AND timestamp IS NOT NULL"
    )
    values = defaultdict(list)
    for rows in group_events(records(valid_df), "session_id").values():
        first, last = (agg(row["timestamp"] for row in rows) for agg in (min, max))
        values[week_start(first), "seconds"].append((last - first).total_seconds())
        values[week_start(first), "events"].append(len(rows))
        if (revenue := round(sum(row["revenue"] or 0 for row in rows), 2)) > 0:
            values[week_start(first), "revenue"].append(revenue)

    estimates = queries.approx_session_quantiles(spark, data_dir).collect()
    assert len(estimates) == 3 * len(values)
    for week, metric, percentile, session_count, estimate in estimates:
        ordered = sorted(values[week, metric])
        min_rank = max(math.floor((percentile / 100 - 0.005) * session_count), 1)
        max_rank = min(
            math.ceil((percentile / 100 + 0.005) * session_count), session_count
        )
        assert session_count == len(ordered)
        assert ordered[min_rank - 1] <= estimate <= ordered[max_rank - 1]


def test_heavy_hitters_are_all_values_with_at_least_one_percent_share(spark, data_dir):
    expected = []
    for column in summaries.TRAFFIC_KEYS:
        values_df = store_events(spark, data_dir).select(column).dropna()
        counts = Counter(value for (value,) in values_df.collect())
        total = counts.total()
        expected += [
            (column, value, n, total) for value, n in counts.items() if n * 100 >= total
        ]
    assert_same_rows(queries.approx_heavy_hitters(spark, data_dir), expected)


def test_heavy_hitters_handles_nulls_and_long_tail(spark):
    expr = "CASE WHEN id < 101 THEN 'early' WHEN id % 10 = 0 THEN string(id) END AS user_id"
    result_df = summaries.heavy_hitters(
        spark.range(0, 99_000, 1, 3).selectExpr(expr), ["user_id"]
    )
    assert to_tuples(result_df) == [("user_id", "early", 101, 9990)]


def test_sampling_deterministically_keeps_ten_percent_of_whole_sessions(
    spark, data_dir
):
    events_df = store_events(spark, data_dir)
    sessions = group_events(records(events_df.filter("session_id != ''")), "session_id")
    sizes = dict(
        queries.sample_sessions(spark, data_dir)
        .select("session_id", "events")
        .collect()
    )
    assert abs(len(sizes) - len(sessions) / 10) <= 1.5 * math.sqrt(len(sessions)) + 1
    assert sizes == {session: len(sessions[session]) for session in sizes}

    searches_df = events_df.filter("event_type = 'search'").repartition(3)
    resampled_ids = {
        row.session_id for row in summaries.sample_sessions(searches_df).collect()
    }
    assert resampled_ids == sizes.keys() & {
        row.session_id for row in searches_df.collect()
    }
