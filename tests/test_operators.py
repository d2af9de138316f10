"""Test the generic operators against brute-force implementations on small random inputs."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, format_string, lit

from footfall.operators import skew
from footfall.operators.components import connected_components
from footfall.operators.cooccurrence import count_cooccurrences
from footfall.operators.itemsets import frequent_itemsets
from footfall.operators.joins import SaltedRows, join_on
from footfall.operators.pagerank import page_rank
from footfall.operators.ranking import exact_median, compute_rank_counts
from footfall.operators.skew import find_hot_keys, thin_copies
from footfall.operators.timeline import (
    sessionize_intervals,
    lookup_as_of,
    with_range_sums,
)
from footfall.operators.walks import compute_removal_probabilities, with_exit_edges
from footfall.operators.windows import SLICE, SlicedWindow
from footfall.session import create_literal_df
from tests.brute_force import absorption_probability, dense_page_rank
from tests.support import assert_same_rows, at

TIMELINE_SCHEMA = "key string, timestamp timestamp, amount long"
EDGES_SCHEMA = "source string, target string, weight long"


def timestamp_at_minute(minute: int):
    return at("1969-12-31T23:00") + timedelta(minutes=minute)


def generate_timeline_rows(seed: int, size: int = 150) -> list[tuple]:
    rng = random.Random(seed)
    keys = {
        (rng.choice(["a", "a", "b", None]), rng.randrange(300)) for _ in range(size)
    }
    return [
        (k, timestamp_at_minute(m), rng.choice([None, -2, 1, 5]))
        for k, m in sorted(keys, key=repr)
    ]


def test_sliced_window_splits_only_hot_keys_into_bounded_slices(spark):
    key_expr = "CASE WHEN id % 3 > 0 THEN string(id % 1000) END AS key"
    df = spark.range(90_000).selectExpr(key_expr, "timestamp_seconds(id) AS timestamp")
    window = SlicedWindow.over_time(df, ["key"], ["timestamp"])
    result_df = window.scan(df, running={"position": lit(1)})
    assert result_df.agg(F.max("position")).first()[0] == 30_000
    slices = result_df.groupBy("key", SLICE).count().collect()
    assert max(row["count"] for row in slices) <= 8192
    assert {row.key for row in slices if row[SLICE] is not None} == {None}
    assert find_hot_keys(df.dropna(), ["key"]) is None


def test_partial_deduplication_keeps_distinct_rows_and_limits_duplicates(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    df = spark.range(0, 30_000, 1, 2).selectExpr(
        key_expr, "timestamp_micros(-1) AS timestamp"
    )
    result_df = thin_copies(df)
    assert_same_rows(result_df.distinct(), df.distinct())
    assert result_df.count() == 10_000 + 2 * 4


def test_sliced_window_matches_unsliced_window(spark, any_skew):
    rows = generate_timeline_rows(1)
    amount = col("amount")
    df = create_literal_df(spark, rows, TIMELINE_SCHEMA)
    result_df = SlicedWindow.over_time(df, ["key"], ["timestamp"]).scan(
        df,
        previous={"earlier": amount},
        running={"so_far": amount},
        overall={"total": amount},
    )
    expected = []
    for key, ts, _ in rows:
        non_null = sorted((t, a) for k, t, a in rows if k == key and a is not None)
        preceding = [a for t, a in non_null if t < ts]
        in_frame = [a for t, a in non_null if t <= ts]
        running = sum(in_frame) if in_frame else None
        expected.append(
            (key, ts, (preceding or [None])[-1], running, sum(a for _, a in non_null))
        )
    assert_same_rows(
        result_df.select("key", "timestamp", "earlier", "so_far", "total"), expected
    )


@pytest.mark.parametrize(("before", "after"), [(30, 0), (0, 7), (None, -1)])
def test_range_sums_match_range_join(spark, any_skew, before, after):
    left = [row[:2] for row in generate_timeline_rows(2)]
    right = generate_timeline_rows(3) * 2
    result_df = with_range_sums(
        create_literal_df(spark, left, "key string, timestamp timestamp"),
        create_literal_df(spark, right, TIMELINE_SCHEMA),
        ["key"],
        {"total": col("amount")},
        None if before is None else timedelta(minutes=before),
        timedelta(minutes=after),
    )

    def sum_in_range(key, ts):
        lower_bound = -math.inf if before is None else -before
        offsets = [
            ((t - ts) / timedelta(minutes=1), a) for k, t, a in right if k == key
        ]
        return sum(
            amount or 0 for offset, amount in offsets if lower_bound <= offset <= after
        )

    assert_same_rows(
        result_df, [(*left_row, sum_in_range(*left_row)) for left_row in left]
    )


def test_as_of_lookup_includes_equal_timestamps_and_breaks_ties_by_min_value(
    spark, any_skew
):
    left = generate_timeline_rows(4)
    right = [
        row
        for row in generate_timeline_rows(5) + generate_timeline_rows(6)
        if row[2] is not None
    ]
    result_df = lookup_as_of(
        create_literal_df(spark, left * 2, TIMELINE_SCHEMA),
        create_literal_df(spark, right, TIMELINE_SCHEMA),
        ["key"],
        col("amount"),
        "latest",
    )

    def get_latest_amount(key, ts):
        candidates = [(ts - t, a) for k, t, a in right if k == key and t <= ts]
        return min(candidates, default=(None, None))[1]

    assert_same_rows(
        result_df, [(key, ts, get_latest_amount(key, ts)) for key, ts, _ in left]
    )


def test_sessionize_handles_nested_intervals(spark):
    intervals = [(0, 100), (10, 11), (130, 131), (162, 162)]
    rows = [
        ("a", timestamp_at_minute(start), timestamp_at_minute(end))
        for start, end in intervals
    ]
    df = create_literal_df(spark, rows, "key string, start timestamp, end timestamp")
    result_df = sessionize_intervals(df, ["key"], "start", "end", timedelta(minutes=30))
    assert [row.chain_number for row in result_df.orderBy("start").collect()] == [
        1,
        1,
        1,
        2,
    ]


def test_exact_median_and_ranks_handle_extreme_values(spark):
    rng = random.Random(7)
    groups = {
        "one": [4.0],
        "even": [1.0, 1.0, 2.0, 1e300],
        "signs": [-math.inf, -1e9, -0.0, 0.0, 1e-300, math.inf, 3.0],
        "dense": [round(rng.gauss(1000, 1), 1) for _ in range(400)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_literal_df(spark, rows, "key string, value double")
    expected_medians = [
        (key, statistics.median(values)) for key, values in groups.items()
    ]
    expected_ranks = [
        (
            key,
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for key, values in groups.items()
        for value in set(values)
    ]
    assert_same_rows(exact_median(df, ["key"], "value", "median"), expected_medians)
    assert_same_rows(compute_rank_counts(df, ["key"], "value"), expected_ranks)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "HOT_ROWS", 7)
    keys = ["hot"] * 60 + [None] * 30 + ["missing"] * 20 + ["cold"]
    df = create_literal_df(
        spark, list(zip(keys, range(len(keys)))), "key string, number int"
    )
    lookup_rows = [("hot", 1), (None, 2), ("cold", 3), ("idle", 4)]
    lookup_df = create_literal_df(spark, lookup_rows, "key string, value int")
    joined_df = SaltedRows(df, ["key"]).join(lookup_df, how)
    assert_same_rows(joined_df, join_on(df, lookup_df, ["key"], how))
    assert joined_df.count() == {"inner": 91, "left": 111, "semi": 91, "anti": 20}[how]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_hot_keys_beyond_max_listed_keys_are_salted(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "HOT_ROWS", 10)
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    sizes = {"first": 300, None: 150, "third": 140, "rare": 1, "unknown": 3}
    rows = [(key, n) for key, size in sizes.items() for n in range(size)]
    df = create_literal_df(spark, rows, "key string, n int")
    bucket_count = skew.compute_salt_buckets(df, ["key"]).count
    assert all(
        sizes[key] <= 10 * count
        for key, count in df.select("key", bucket_count).collect()
    )
    lookup_rows = [
        ("first", 1),
        (None, 2),
        ("third", 3),
        ("third", 4),
        ("rare", 5),
        ("absent", 6),
    ]
    lookup_df = create_literal_df(spark, lookup_rows, "key string, value int")
    joined_df = SaltedRows(df, ["key"]).join(lookup_df, how)
    assert_same_rows(joined_df, join_on(df, lookup_df, ["key"], how))


def generate_random_groups(seed: int) -> dict[str, set[str]]:
    """Generate small and medium groups, plus two supersets with items no other group contains."""
    rng = random.Random(seed)
    items = [f"i{i}" for i in range(40)]
    sizes = [1, 2, 3, 4] * 12 + [9, 12, 12, 15]
    groups = {
        f"g{n}": set(rng.sample(items[:28], size)) for n, size in enumerate(sizes)
    }
    return {**groups, "robot": set(items), "crawler": {*items, "lonely"}}


def create_memberships_df(spark, groups):
    rows = [(group, item) for group, items in groups.items() for item in items]
    return create_literal_df(spark, rows, "group string, item string")


@pytest.mark.parametrize(
    ("small_group", "min_shared", "best"),
    [(99, 2, None), (4, 2, None), (4, 3, 3), (13, 2, 3)],
)
def test_cooccurrences_are_exact_for_any_group_size_threshold(
    spark, small_group, min_shared, best
):
    groups = generate_random_groups(8)
    counts = Counter(
        pair for items in groups.values() for pair in permutations(items, 2)
    )
    partners = defaultdict(list)
    for (item, partner), count in sorted(
        counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        if count >= min_shared:
            partners[item].append((item, partner, count))
    df = count_cooccurrences(
        create_memberships_df(spark, groups), min_shared, best, small_group
    )
    assert_same_rows(
        df.drop("rank"), [row for rows in partners.values() for row in rows[:best]]
    )


def test_cooccurrences_avoid_pair_explosion_for_large_groups(spark):
    items_df = spark.range(100_000).select(format_string("i%06d", "id").alias("item"))
    df = items_df.select(
        explode(lit(["robot", "crawler", "guest"])).alias("group"), "item"
    )
    result_df = count_cooccurrences(df, best=2).groupBy("partner", "shared").count()
    assert_same_rows(
        result_df, [("i000000", 3, 99_999), ("i000001", 3, 99_999), ("i000002", 3, 2)]
    )


def test_cooccurrences_avoid_pair_explosion_for_partially_overlapping_large_groups(
    spark,
):
    expr = "stack(3, 'a', id < 70000, 'b', id >= 30000, 'c', id % 2 = 0) AS (group, is_member)"
    df = spark.range(100_000).selectExpr("id AS item", expr).filter("is_member")
    result_df = count_cooccurrences(df.select("group", "item"), best=1)
    # An item's top partner is the lowest-ID other item that belongs to all of its groups.
    expected = [
        (0, 2, 14_999),
        (2, 2, 1),
        (30_000, 2, 35_000),
        (30_000, 3, 19_999),
        (30_002, 3, 1),
    ]
    assert_same_rows(result_df.groupBy("partner", "shared").count(), expected)


def test_frequent_itemsets_of_every_size(spark):
    rng = random.Random(9)
    groups = {
        f"g{n}": set(rng.sample("abcdefgh", rng.randint(1, 6))) for n in range(50)
    }
    groups["everything"] = set("abcdefghijkl")
    counts = Counter(
        subset
        for items in groups.values()
        for size in range(2, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    expected = [(list(subset), count) for subset, count in counts.items() if count >= 3]
    assert max(len(items) for items, _ in expected) >= 5
    assert_same_rows(
        frequent_itemsets(create_memberships_df(spark, groups), 3), expected
    )


@pytest.mark.parametrize("any_skew", ["no hot keys", "some hot keys"], indirect=True)
def test_connected_components_on_chain_star_and_ring_graphs(spark, any_skew):
    nodes = [f"n{i}" for i in range(130)] + ["～", "\U0001f600"]
    random.Random(10).shuffle(nodes)
    chain = nodes[:80]
    star = nodes[80:125]
    ring = nodes[125:]
    edges = [
        *pairwise(chain),
        *[(max(star), leaf) for leaf in star],
        *pairwise([*ring, ring[0]]),
    ]
    edges_df = create_literal_df(spark, edges * 2, "a string, b string")
    result_df = connected_components(edges_df)
    components = (chain, star, ring)
    assert_same_rows(
        result_df, [(n, min(c)) for c in components for n in c if n != min(c)]
    )


@pytest.mark.parametrize("shape", ["tangle with hot nodes", "chain into a ring"])
def test_page_rank_converges_to_linear_system_solution(spark, monkeypatch, shape):
    monkeypatch.setattr(skew, "HOT_ROWS", 9)
    rng = random.Random(11)
    nodes = [f"n{i}" for i in range(20)]
    weights = Counter(
        (rng.choice(nodes[:16]), rng.choice(nodes[1:19])) for _ in range(200)
    )
    if shape == "chain into a ring":
        weights = Counter(pairwise([*nodes, nodes[-3]]))
    scores_df = page_rank(
        create_literal_df(spark, [(node,) for node in nodes], "node string"),
        create_literal_df(
            spark, [(*edge, weight) for edge, weight in weights.items()], EDGES_SCHEMA
        ),
        tolerance=1e-10,
    )
    assert_same_rows(
        scores_df, dense_page_rank(nodes, weights).items(), tolerance=1e-10
    )


@pytest.mark.parametrize("tolerance", [1e-12, 1e-4])
def test_removal_probabilities_match_solving_chain_with_state_removed(spark, tolerance):
    weights = {
        ("start", "a"): 5,
        ("start", "b"): 2,
        ("a", "a"): 90,
        ("a", "b"): 1,
        ("b", "a"): 1,
    }
    weights |= {
        ("b", "c"): 1,
        ("a", "goal"): 3,
        ("b", "goal"): 2,
        ("a", "out"): 4,
        ("c", "out"): 1,
    }
    edges_df = create_literal_df(
        spark, [(*edge, w) for edge, w in weights.items()], EDGES_SCHEMA
    )
    df = compute_removal_probabilities(edges_df, "start", "goal", tolerance).filter(
        "state != 'out'"
    )
    base = absorption_probability(weights, "start", "goal")
    expected = [
        (s, base, absorption_probability(weights, "start", "goal", without=s))
        for s in "abc"
    ]
    assert_same_rows(df, expected, tolerance=tolerance)
    assert np.isclose(expected[2][2], base)


def test_removal_probabilities_scale_to_long_tail_of_rare_states(spark):
    n_rare = 50_000
    tail = spark.range(n_rare).selectExpr(
        "stack(2, 'hub', string(id), 1L, string(id), 'hub', 1L)"
    )
    core = [
        ("start", "hub", 1),
        ("hub", "goal", 33 * n_rare),
        ("hub", "out", 66 * n_rare),
    ]
    df = compute_removal_probabilities(
        create_literal_df(spark, core, EDGES_SCHEMA).union(tail), "start", "goal"
    )
    probs = {
        row.state: row.chance_without for row in df.filter("state != 'out'").collect()
    }
    assert probs.pop("hub") == pytest.approx(0, abs=1e-6)
    assert len(probs) == n_rare
    assert np.allclose(
        list(probs.values()), 33 * n_rare / (99 * n_rare + 1), rtol=0, atol=1e-8
    )


def test_exit_edges_terminate_every_sequence(spark):
    edges = [
        ("start", "a", 3),
        ("a", "a", 4),
        ("a", "b", 1),
        ("start", "b", 1),
        ("b", "a", 2),
    ]
    result_df = with_exit_edges(create_literal_df(spark, edges, EDGES_SCHEMA), "end")
    assert_same_rows(result_df, [*edges, ("a", "end", 4)])


def test_sliced_window_bounds_slice_size_for_identical_timestamps(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    df = spark.range(200_000).selectExpr(
        "'robot' AS key", "timestamp_micros(0) AS timestamp", "id"
    )
    window = SlicedWindow.over_time(df, ["key"], ["timestamp", "id"])
    result_df = window.scan(df, running={"place": lit(1)})
    assert result_df.filter("place != id + 1").isEmpty()
    assert result_df.groupBy("slice").count().agg(F.max("count")).first()[0] <= 8192
