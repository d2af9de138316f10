"""Test models for out-of-time accuracy, data leakage and recovery of synthetic signals."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from footfall.models import (
    anomalies,
    churn,
    clusters,
    forecast,
    lift,
    propensity,
    queries,
)
from footfall.models.classifier import evaluate_scores
from footfall.models.pricing import price_elasticity
from footfall.models.recommendations import Recommender
from footfall.models.spending import forecast_spending
from footfall.sources.dataset import store_events
from tests.brute_force import area_under_roc
from tests.support import (
    assert_same_rows,
    at,
    event,
    make_events_df,
    records,
    to_tuples,
)

CUTOFF = at("2024-02-19")


@pytest.fixture
def large_dir(samples):
    return str(samples / "sf0.1")


@pytest.mark.parametrize(
    ("query", "score", "outcome", "least_area", "most_bias"),
    [
        (queries.purchase_propensity, "score", "purchased", 0.6, 0.05),
        (queries.churn_risk, "risk", "churned", 0.65, 0.1),
    ],
)
def test_classifiers_meet_auc_and_bias_thresholds(
    spark, large_dir, query, score, outcome, least_area, most_bias
):
    scored = query(spark, large_dir)
    scores, labels = np.array(to_tuples(scored.select(score, outcome))).T
    auc = area_under_roc(scores, labels)
    assert auc >= least_area
    assert abs(scores.mean() - labels.mean()) <= most_bias
    assert 0 <= scores.min() and scores.max() <= 1
    assert evaluate_scores(scored, score, outcome).area_under_roc == pytest.approx(
        auc, abs=1e-3
    )


def test_propensity_does_not_leak_data_after_session_start(spark, awkward_dir):
    events_df = store_events(spark, awkward_dir)
    grouped = events_df.where("session_id != '' AND timestamp IS NOT NULL").groupBy(
        "session_id"
    )
    sessions = grouped.agg(
        F.min("timestamp"), expr("max(int(event_type <=> 'purchase'))")
    )
    scored = propensity.purchase_propensity(events_df, CUTOFF.date())
    assert_same_rows(
        scored.drop("score"), [row for row in to_tuples(sessions) if row[1] >= CUTOFF]
    )

    as_of = at("2024-02-26T05:00")
    history_df = events_df.where(col("timestamp") <= as_of)
    as_of_df = propensity.purchase_propensity(history_df, CUTOFF.date())
    full_data_df = scored.where(col("started_at") <= as_of)
    assert_same_rows(
        as_of_df.drop("purchased"), full_data_df.drop("purchased"), tolerance=1e-6
    )


def test_churn_risk_does_not_leak_data_after_scoring_date(spark, awkward_dir):
    events_df = store_events(spark, awkward_dir)
    day = date(2024, 2, 18)
    dates_by_user = defaultdict(set)
    for user, ts in to_tuples(events_df.select("user_id", "timestamp").dropna()):
        dates_by_user[user].add(ts.date())
    expected = [
        (
            user,
            len(recent),
            max(recent),
            int(not any(day < d <= date(2024, 3, 3) for d in active)),
        )
        for user, active in dates_by_user.items()
        if (recent := [d for d in active if date(2024, 1, 22) <= d <= day])
    ]
    scored = churn.churn_risk(events_df, day)
    assert_same_rows(scored.drop("risk"), expected)

    as_of_df = churn.churn_risk(events_df.where(col("timestamp") < CUTOFF), day)
    assert_same_rows(as_of_df.drop("churned"), scored.drop("churned"), tolerance=1e-6)


def products_by_user(df):
    products = defaultdict(set)
    for user, product, _ in to_tuples(
        df.select("user_id", "product_id", "timestamp").dropna()
    ):
        products[user].add(product)
    return products


def validate_recommendation_lists(recommendations_df, seen):
    """Assert recommendations are complete, ranked and unseen; return the product set per user."""
    catalogue = set().union(*seen.values())
    rows = defaultdict(list)
    for user, *entry in sorted(to_tuples(recommendations_df)):
        rows[user].append(entry)
    assert rows.keys() <= seen.keys()
    recs = {user: {product for _, product, _ in rows[user]} for user in seen}
    for user, products in seen.items():
        expected_count = min(10, len(catalogue) - len(products))
        scores = [score for _, _, score in rows[user]]
        assert [rank for rank, _, _ in rows[user]] == list(range(1, expected_count + 1))
        assert len((recs[user] & catalogue) - products) == expected_count
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    return recs


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    events_df = store_events(spark, large_dir)
    seen = products_by_user(events_df.where(col("timestamp") < CUTOFF))
    holdout = products_by_user(events_df.where(col("timestamp") >= CUTOFF))
    recs = validate_recommendation_lists(
        queries.product_recommendations(spark, large_dir), seen
    )

    user_counts = Counter(product for products in seen.values() for product in products)
    by_popularity = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    hits = baseline_hits = 0
    for user, products in seen.items():
        baseline = islice(
            (product for product in by_popularity if product not in products), 10
        )
        hits += not holdout[user].isdisjoint(recs[user])
        baseline_hits += not holdout[user].isdisjoint(baseline)
    assert hits > 1.2 * baseline_hits


def test_popularity_ties_are_broken_by_product_id(spark):
    history_df = make_events_df(
        spark, [event(user_id=f"u{n}", product_id=f"p{n}") for n in range(10, 90)]
    )
    test_df = make_events_df(
        spark, [event(user_id=f"u{n}", product_id="p19") for n in range(50, 80)]
    )
    recommender = Recommender(history_df)
    assert recommender.hit_report(recommender.recommend(), test_df).popular_hits == 30


def test_recommendations_are_complete_on_edge_case_data(spark, awkward_dir):
    history_df = store_events(spark, awkward_dir).where(col("timestamp") < CUTOFF)
    validate_recommendation_lists(
        queries.product_recommendations(spark, awkward_dir),
        products_by_user(history_df),
    )


def test_recommendation_lists_are_short_only_when_catalogue_is_exhausted(spark):
    seen = {
        "all": range(30),
        "most": range(2, 29),
        "every_other": range(0, 30, 2),
        "one": [7],
    }
    views = [
        event(user_id=user, product_id=f"p{n}") for user in seen for n in seen[user]
    ]
    history_df = make_events_df(spark, views)
    recommender = Recommender(history_df)
    recs = validate_recommendation_lists(
        recommender.recommend(), products_by_user(history_df)
    )
    assert recs["most"] == {"p0", "p1", "p29"}

    holdout = [("most", "p1"), ("one", "unheard_of"), ("all", "p1"), ("stranger", "p1")]
    test_df = make_events_df(
        spark, [event(user_id=user, product_id=p) for user, p in holdout]
    )
    report = recommender.hit_report(recommender.recommend(), test_df)
    assert (report.test_users, report.hits, report.popular_hits) == (2, 1, 1)


def test_candidate_pruning_keeps_recommendations_exact_for_heavy_users(spark):
    rng, start = random.Random(1), at("2024-01-01")
    paths = {
        f"u{n}": [f"p{p}" for p in rng.sample(range(1000), 100)] for n in range(300)
    }
    adjacency = defaultdict(Counter)
    for source, neighbor in (
        edge for path in paths.values() for edge in pairwise(path)
    ):
        adjacency[source][neighbor] += 1
        adjacency[neighbor][source] += 1
    user_counts = Counter(product for path in paths.values() for product in path)
    degrees = {product: counts.total() for product, counts in adjacency.items()}
    expected, candidate_count = [], 0
    for user, path in paths.items():
        scores = defaultdict(float)
        for product in path:
            for neighbor, count in adjacency[product].items():
                scores[neighbor] = max(
                    scores[neighbor], count / (degrees[product] + 30)
                )
        unseen = sorted(
            scores.keys() - set(path), key=lambda p: (-scores[p], -user_counts[p], p)
        )
        expected += [
            (user, rank, p, scores[p]) for rank, p in enumerate(unseen[:10], start=1)
        ]
        candidate_count += len(unseen)

    views = [
        event(
            user_id=user, product_id=product, timestamp=start + timedelta(seconds=step)
        )
        for user, path in paths.items()
        for step, product in enumerate(path)
    ]
    recommender = Recommender(make_events_df(spark, views))
    assert_same_rows(recommender.recommend(), expected)
    assert recommender._votes().count() < candidate_count / 10


def test_clusters_are_compact_and_assign_users_to_nearest_centroid(spark, samples):
    clustered_df = queries.user_clusters(spark, str(samples / "sf0.01"))
    matrix = np.array(to_tuples(clustered_df.drop("user_id")))
    points = np.log1p(matrix[:, :-1])
    labels = matrix[:, -1]
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * total_sum_of_squares
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    stats_df = (
        clusters.describe_clusters(clustered_df)
        .orderBy("cluster")
        .drop("cluster", "users")
    )
    assert np.allclose(to_tuples(stats_df), centroids)


def test_cluster_features_are_exact_and_labels_consistent_on_edge_case_data(
    spark, awkward_dir
):
    counts = Counter(
        to_tuples(store_events(spark, awkward_dir).select("user_id", "event_type"))
    )
    users = {user for user, _ in counts} - {None}
    event_types = clusters.ACTIVITY_COUNTS.values()
    clustered_df = queries.user_clusters(spark, awkward_dir)
    expected = [(user, *(counts[user, kind] for kind in event_types)) for user in users]
    assert_same_rows(clustered_df.drop("cluster"), expected)
    points = {row[1:] for row in to_tuples(clustered_df)}
    assert len(points) == len({point[:-1] for point in points})
    assert {point[-1] for point in points} == {0, 1, 2, 3}


@pytest.mark.parametrize("distinct_points", [1, 4, 5])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, distinct_points):
    view_counts = {f"u{i}": 1 for i in range(300)}
    view_counts.update(
        {f"busy{count}": count for count in range(2, distinct_points + 1)}
    )
    rows = [
        event(user_id=user) for user, count in view_counts.items() for _ in range(count)
    ]
    clustered_df = clusters.cluster_users(make_events_df(spark, rows))
    assignments_df = clustered_df.select("page_views", "cluster").distinct()
    assert assignments_df.count() == distinct_points
    assert {row.cluster for row in assignments_df.collect()} == set(
        range(min(4, distinct_points))
    )


def test_traffic_forecast_beats_flat_baseline_without_leakage(spark, large_dir):
    events_df = store_events(spark, large_dir)
    first_day = date(2024, 2, 26)
    forecast_df = forecast.forecast_traffic(events_df, first_day)
    error = forecast.forecast_error(forecast_df)
    assert error.forecast <= 0.9 * error.flat

    counts = Counter(
        (category, ts.replace(minute=0, second=0, microsecond=0))
        for category, ts in to_tuples(
            events_df.select("category", "timestamp").dropna()
        )
    )
    start = at("2024-02-26")
    totals = Counter(
        c for c, hour in counts.elements() if at("2024-01-01") <= hour < start
    )
    week = [start + timedelta(hours=hour) for hour in range(168)]
    expected = [
        (c, h, counts[c, h], n / 1344)
        for c, n in totals.items()
        if n >= 100
        for h in week
    ]
    assert_same_rows(forecast_df.drop("forecast"), expected)

    as_of_df = forecast.forecast_traffic(
        events_df.where(col("timestamp") < start), first_day
    )
    assert_same_rows(as_of_df.drop("actual"), forecast_df.drop("actual"))


def test_traffic_forecast_reproduces_seasonality_and_ignores_out_of_scope_events(spark):
    noons = [at("2024-01-01T12:00") + timedelta(days=day) for day in range(56)]
    noise = [
        event(timestamp=None),
        event(timestamp=at("1970-01-01")),
        event(category="rare"),
    ]
    rows = [
        event(timestamp=noon, category=c) for noon in noons for c in ("Toys", None)
    ] * 2
    forecast_df = forecast.forecast_traffic(
        make_events_df(spark, rows + noise), date(2024, 2, 26)
    )
    hours = [at("2024-02-26") + timedelta(hours=hour) for hour in range(168)]
    expected = [("Toys", hour, 0, 2.0 if hour.hour == 12 else 0.0) for hour in hours]
    assert_same_rows(forecast_df.drop("flat"), expected)


def test_anomaly_scores_match_tail_probabilities_on_edge_case_data(spark, awkward_dir):
    events_df = store_events(spark, awkward_dir)
    scored = anomalies.session_anomaly_scores(events_df)
    event_counts = Counter(
        row["session_id"] for row in records(events_df) if row["session_id"]
    )
    assert_same_rows(scored.select("session_id", "events"), event_counts.items())

    matrix = np.array(to_tuples(scored.drop("session_id", "started_at", "main_reason")))
    bins = np.floor(np.log2(matrix[:, 1:] + 1) * 4)
    tail_probs = (bins[None, :] >= bins[:, None]).mean(axis=1)
    assert np.allclose(matrix[:, 0], -np.log(tail_probs).sum(axis=1))


def test_injected_anomalies_rank_in_top_percentile(spark, samples):
    # Two synthetic sessions: a bot that clicks ads, and a tracker that sends duplicate events.
    start = at("2024-03-01T12:00")
    click = event(session_id="robot", event_type="ad_click")
    bot = [
        {**click, "event_id": str(n), "timestamp": start + timedelta(seconds=n)}
        for n in range(200)
    ]
    duplicates = [event(session_id="stuck", device_type=None)] * 12
    df = store_events(spark, str(samples / "sf0.01")).union(
        make_events_df(spark, bot + duplicates)
    )
    ranked = anomalies.session_anomaly_scores(df).orderBy(desc("score")).collect()
    top_percentile = {row.session_id for row in ranked[: len(ranked) // 100]}
    assert {"robot", "stuck"} <= top_percentile
    assert ranked[-1].score >= 0


def test_spending_forecast_beats_run_rate_and_reports_bias(spark, large_dir):
    forecast_df = queries.user_spending_forecast(spark, large_dir)
    all_users = forecast_df.toPandas()
    users = all_users[all_users.user_id != "user_1000"]
    assert (
        all_users.forecast_days.between(0, 14).all()
        and (all_users.forecast_revenue >= 0).all()
    )
    for metric in ("days", "revenue"):
        past, actual, predicted = (
            users[f"{n}_{metric}"] for n in ("past", "actual", "forecast")
        )
        squared_error = ((predicted - actual) ** 2).sum()
        assert squared_error <= 0.9 * ((past * 2 / 7 - actual) ** 2).sum()
        assert squared_error < ((past.mean() * 2 / 7 - actual) ** 2).sum()
        assert predicted.sum() == pytest.approx(actual.sum(), rel=0.3)
        bias = all_users[predicted.name].sum() / all_users[actual.name].sum() - 1
        assert forecast_df.schema[predicted.name].metadata["bias"] == pytest.approx(
            bias
        )


def test_spending_forecast_does_not_leak_future_data(spark, awkward_dir):
    events_df = store_events(spark, awkward_dir)
    period = (date(2024, 1, 1), date(2024, 2, 18))
    full_data_df, as_of_df = (
        forecast_spending(df, *period).drop("actual_days", "actual_revenue")
        for df in (events_df, events_df.where(col("timestamp") < CUTOFF))
    )
    assert_same_rows(full_data_df, as_of_df, tolerance=1e-6)


def test_lift_separates_treatment_effect_from_activity_bias(spark):
    # Synthetic users: "effective" adds 0.5 purchases per exposed user. "bystander" has no effect
    # but mostly reaches highly active users, who buy more regardless.
    rng, rows = random.Random(1), []
    for i in range(3000):
        user, session_count = f"u{i}", rng.choice([1, 6])
        rows += [
            event(user_id=user, timestamp=at(f"2024-02-1{n}"))
            for n in range(session_count)
        ]
        rows.append(event(user_id=user))
        purchases = sum(rng.random() < 0.3 for _ in range(session_count))
        if rng.random() < session_count / 8:
            rows.append(event(user_id=user, ad_campaign_id="bystander"))
        if rng.random() < 0.3:
            rows.append(event(user_id=user, ad_campaign_id="effective"))
            purchases += rng.random() < 0.5
        rows += [
            event(user_id=user, event_type="purchase", timestamp=at("2024-03-02"))
        ] * purchases

    lift_df = lift.incremental_lift(make_events_df(spark, rows))
    true_effects = {"effective": 0.5, "bystander": 0.0}
    assert lift_df.count() == len(true_effects)
    for row in records(lift_df):
        expected = true_effects[row["ad_campaign_id"]] * row["matched_users"]
        assert abs(row["incremental_purchases"] - expected) < 3 * row["standard_error"]
        assert row["standard_error"] < 0.07 * row["matched_users"]


def test_lift_does_not_credit_purchases_before_exposure(spark):
    rows = []
    for i in range(200):
        user = f"u{i}"
        campaign = "late" if i < 100 else None
        rows.append(
            event(
                user_id=user, timestamp=at("2024-01-09T15:00"), ad_campaign_id=campaign
            )
        )
        rows.append(
            event(user_id=user, timestamp=at("2024-01-06"), event_type="purchase")
        )
        if campaign:
            rows.append(
                event(user_id=user, timestamp=at("2024-01-09"), event_type="purchase")
            )
    lift_df = lift.incremental_lift(make_events_df(spark, rows))
    assert to_tuples(lift_df.select("matched_users", "incremental_purchases")) == [
        (100, 0.0)
    ]


def test_lift_equals_brute_force_stratified_matching_on_edge_case_data(
    spark, awkward_dir
):
    days = defaultdict(set)
    orders = defaultdict(list)
    first_seen = {}
    exposures = defaultdict(dict)
    events_df = store_events(spark, awkward_dir).dropna(subset=["user_id", "timestamp"])
    for row in records(events_df.orderBy("timestamp")):
        user, ts = row["user_id"], row["timestamp"]
        days[user].add(ts.date())
        if row["event_type"] == "purchase":
            orders[user].append(ts)
        else:
            first_seen.setdefault((user, ts.date()), ts)
            exposures[row["ad_campaign_id"]].setdefault(user, ts)
    del exposures[None]

    def get_stratum(user: str, day: date) -> list[int]:
        counts = (
            sum(d < day for d in days[user]),
            sum(t.date() < day for t in orders[user]),
        )
        return [
            int(math.log2(count + 1) * scale) for count, scale in zip(counts, (2, 1))
        ]

    def count_control_purchases(user: str, day: date, exposed: dict) -> list[int]:
        return [
            sum(start <= ts <= start + timedelta(days=7) for ts in orders[control])
            for (control, visit_day), start in first_seen.items()
            if visit_day == day
            and (control not in exposed or exposed[control].date() > day)
            if get_stratum(control, day) == get_stratum(user, day)
        ]

    expected = []
    for campaign, exposed in exposures.items():
        controls = [
            count_control_purchases(user, t.date(), exposed)
            for user, t in exposed.items()
        ]
        means = [np.mean(group) for group in controls if group]
        expected.append((campaign, len(exposed), len(means), float(sum(means))))
    columns = ["ad_campaign_id", "reached_users", "matched_users", "expected_purchases"]
    lift_df = queries.campaign_incremental_lift(spark, awkward_dir)
    assert_same_rows(lift_df.select(columns), expected)


def test_elasticity_matches_regression_with_product_fixed_effects(spark, awkward_dir):
    df = store_events(spark, awkward_dir)
    prices, converted = defaultdict(list), set()
    for row in records(
        df.where("session_id != ''").dropna(subset=["category", "product_id"])
    ):
        offer = (row["category"], row["product_id"], row["session_id"])
        if row["event_type"] == "page_view" and 0 < (row["price"] or 0) <= 10_000:
            prices[offer].append(row["price"])
        if row["event_type"] in ("add_to_cart", "purchase"):
            converted.add(offer)
    by_product = defaultdict(list)
    for offer, viewed_prices in prices.items():
        if offer[0] == "Toys":
            by_product[offer[1]].append(
                (np.log(min(viewed_prices)), offer in converted)
            )
    panel = [
        offers for offers in by_product.values() if len({x for x, _ in offers}) > 1
    ]

    dummies = np.eye(len(panel))
    design = np.array(
        [[x, *dummy] for offers, dummy in zip(panel, dummies) for x, _ in offers]
    )
    outcomes = np.array([float(y) for offers in panel for _, y in offers])
    (slope, *_), (rss,), *_ = np.linalg.lstsq(design, outcomes)
    variance = rss / np.subtract(*design.shape) * np.linalg.inv(design.T @ design)[0, 0]
    rate = outcomes.mean()
    expected = (
        "Toys",
        len(panel),
        len(outcomes),
        rate,
        slope / rate,
        np.sqrt(variance) / rate,
    )
    assert_same_rows(price_elasticity(df).where("category = 'Toys'"), [expected])
