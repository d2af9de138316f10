"""Test nearest-neighbour search against a full cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from footfall.llm.collisions import CollisionIndex
from footfall.llm.neighbours import NeighbourSearch
from footfall.session import create_literal_df
from tests.llm import corpus
from tests.support import assert_same_rows


def make_vectors_df(spark, rows):
    return create_literal_df(spark, rows, "vec_id long, embedding array<double>")


def random_unit_vectors(count, dimensions):
    vectors = np.random.default_rng(count).standard_normal((count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [3, 64])
def test_index_has_high_recall_with_few_candidates(dimensions):
    vectors = random_unit_vectors(8000, dimensions)
    index = CollisionIndex(vectors, 5)
    hit_count = 0
    candidate_count = 0
    for query in random_unit_vectors(100, dimensions):
        candidates = index.candidates(query, 5)
        hit_count += np.isin(np.argsort(vectors @ query)[-5:], candidates).sum()
        candidate_count += len(candidates)
    assert hit_count >= 0.97 * 500
    assert candidate_count <= 0.1 * 100 * len(vectors)


def test_sharded_search_meets_recall_target_with_exact_scores(spark):
    unit_vectors = random_unit_vectors(1500, 32)
    vectors_df = make_vectors_df(
        spark, [(n, (vec * (1 + n)).tolist()) for n, vec in enumerate(unit_vectors)]
    )
    queries_df = vectors_df.filter("vec_id % 3 = 0")
    search = NeighbourSearch(block_rows=400)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    results = (
        search.search(vectors_df, queries_df).orderBy("query_id", "rank").collect()
    )
    assert [row.rank for row in results] == [1, 2, 3, 4, 5] * 500
    assert all(
        math.isclose(row.score, similarities[row.query_id, row.vec_id])
        for row in results
    )
    recall = np.mean(
        [row.vec_id in np.argsort(similarities[row.query_id])[-5:] for row in results]
    )
    assert recall >= 0.97
    assert search.recall(vectors_df, queries_df) == pytest.approx(recall)


def test_search_handles_ties_duplicates_and_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (4, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (3, [-1e300, 0.0]),
    ]
    rows += [
        (5, None),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [1.0, math.nan]),
        (9, [math.inf, 1.0]),
    ]
    rows += [(10, []), (11, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    vectors_df = corpus.with_conflicting_columns(make_vectors_df(spark, rows))
    result_df = NeighbourSearch().search(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 4")
    )
    assert_same_rows(result_df, [(0, 1, 2, 0.6), (0, 2, 4, 0.6), (0, 3, 3, -1.0)])


def test_ties_among_many_identical_vectors_are_broken_by_smallest_id(spark):
    vectors_df = make_vectors_df(spark, [(n, [0.3, -0.7, 0.1]) for n in range(600)])
    result_df = NeighbourSearch(k=2, block_rows=100).search(
        vectors_df, vectors_df.filter("vec_id IN (1, 50)")
    )
    assert_same_rows(
        result_df, [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (50, 1, 0, 1.0), (50, 2, 1, 1.0)]
    )


def test_empty_input_returns_no_neighbours(spark):
    assert (
        NeighbourSearch()
        .search(make_vectors_df(spark, []), make_vectors_df(spark, []))
        .collect()
        == []
    )
