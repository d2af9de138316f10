"""Test the quality classifier on held-out texts, and its solver against a hand-computed optimum."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.nbsvm import dual_coordinate_descent, log_count_ratios
from footfall.llm.quality import QualityClassifier, text_features
from footfall.session import create_literal_df
from tests.llm import corpus

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTORS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join([words[0]] * len(words)),
]


def labelled_texts(count, seed):
    rng = random.Random(seed)
    for doc_id in range(count):
        text = corpus.random_text(rng, rng.randrange(20, 200))
        is_good = doc_id % 4 > 0
        yield doc_id, (
            text if is_good else TEXT_CORRUPTORS[doc_id % 3](text.split())
        ), int(is_good)


def fit_classifier(spark, rows, labels=None, **bounds):
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, [row[:2] for row in rows])
    )
    labels = [(row[0], row[2]) for row in rows] if labels is None else labels
    return QualityClassifier.fit(
        docs_df, create_literal_df(spark, labels, "doc_id long, label int"), **bounds
    )


def test_solver_maximizes_margin_subject_to_cost_bound():
    examples = [np.array([0])] * 3 + [np.array([1])] * 3
    labels = np.array([1, 1, 1, 0, 0, 0])
    ratios = log_count_ratios(examples, labels, features=3)
    assert ratios == pytest.approx([np.log(4), -np.log(4), 0])
    weights, bias = dual_coordinate_descent(examples, labels, ratios, cost=10)
    assert [*weights, bias] == pytest.approx([1, 1, 0, 0], abs=0.05)
    weights, bias = dual_coordinate_descent(examples, labels, ratios, cost=0.1)
    assert [*weights, bias] == pytest.approx([0.3, 0.3, 0, 0], abs=1e-6)


def test_text_features_are_independent_of_batching():
    texts = ["", "a a", "a", " ", "a B! a a é", "é"]
    batch_features = text_features(pa.array(texts))
    assert [f.tolist() for f in batch_features] == [
        text_features(pa.array([t]))[0].tolist() for t in texts
    ]


@pytest.mark.parametrize(
    "bounds", [{}, {"max_examples": 150, "max_example_features": 25_000}]
)
def test_classifier_drops_only_corrupted_held_out_texts(spark, bounds):
    classifier = fit_classifier(spark, list(labelled_texts(300, seed=1)), **bounds)
    held_out = [
        *labelled_texts(200, seed=2),
        (200, corpus.random_text(random.Random(3), 250_000), 1),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, [row[:2] for row in held_out])
    )
    filtered_df = classifier.keep_good(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and corpus.conflicting_columns_are_intact(filtered_df)
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        row[0] for row in held_out if row[2]
    }

    edge_case_df = corpus.documents(spark, corpus.EDGE_CASE_ROWS).select(
        classifier.score("text")
    )
    scores = [score for (score,) in edge_case_df.collect()]
    assert all(0 <= score <= 1 for score in scores) and len({*scores[:3]}) == 1


def test_fit_ignores_invalid_labels(spark):
    rows = [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    labels = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 1),
        (3, 1),
        (3, 0),
        (4, None),
        (4, 7),
        (None, 0),
        (99, 0),
    ]
    test_df = corpus.documents(spark, [(0, "a")])
    assert test_df.select(fit_classifier(spark, rows, labels).score("text")).first()[
        0
    ] == pytest.approx(0.75)
    untrained = fit_classifier(spark, [], [])
    assert test_df.select(untrained.score("text")).first()[0] == pytest.approx(0.5)
    assert untrained.keep_good(test_df.limit(0)).collect() == []
