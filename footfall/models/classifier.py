"""Logistic regression on numeric and categorical features, with evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from footfall.functions.literals import double_array
from footfall.session import materialize_with_metrics

# Text values are hashed into this many buckets, so the model has a fixed size.
TEXT_BUCKETS = 1024

# Pseudo-count that smooths each bucket's rate towards the base rate, regularizing rare values.
PRIOR_ROWS = 200

_SCORE_STEPS = 10_000


def _bucket(text: str) -> Column:
    return pmod(xxhash64(text), lit(TEXT_BUCKETS)).cast("int")


def _text_log_odds(
    labeled_df: DataFrame, text_cols: Sequence[str], base_rate: float
) -> list[Column]:
    """Target-encode each text column as the smoothed log odds of the label in its hash bucket."""
    if not text_cols:
        return []
    buckets = posexplode(array(*map(_bucket, text_cols))).alias("text", "bucket")
    grouped = labeled_df.select(buckets, "label").groupBy("text", "bucket")
    rates = np.full((len(text_cols), TEXT_BUCKETS), base_rate)
    for col_index, bucket, row_count, positives in grouped.agg(
        count("*"), F.sum("label")
    ).collect():
        rates[col_index, bucket] = (positives + PRIOR_ROWS * base_rate) / (
            row_count + PRIOR_ROWS
        )
    log_odds = np.log(rates / (1 - rates))
    return [
        get(double_array(row), _bucket(name)) for name, row in zip(text_cols, log_odds)
    ]


def fit_classifier(
    train_df: DataFrame,
    label: Column,
    numbers: Sequence[Column],
    text_cols: Sequence[str] = (),
) -> Column:
    """Fit a binary logistic regression and return the predicted probability as a Column.

    The numeric features in `numbers` must be finite. If the training set is empty or has only one
    class, no model is fitted and every row gets the smoothed base rate.
    """
    labeled_df, metrics = materialize_with_metrics(
        train_df.withColumn("label", label.cast("double")),
        positive=count_if(col("label") == 1),
    )
    base_rate = (metrics["positive"] + 1) / (metrics["rows"] + 2)
    if metrics["positive"] in (0, metrics["rows"]):
        return lit(base_rate)

    features = [
        *(n.cast("double") for n in numbers),
        *_text_log_odds(labeled_df, text_cols, base_rate),
    ]
    vectors = labeled_df.select(
        array_to_vector(array(*features)).alias("features"), "label"
    )
    model = LogisticRegression(regParam=10 / metrics["rows"], maxIter=30, tol=1e-5).fit(
        vectors
    )
    terms = [
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


@dataclass(frozen=True)
class ScoreMetrics:
    """Ranking and calibration metrics for a binary classifier. Undefined metrics are None."""

    rows: int
    area_under_roc: float | None
    mean_score: float | None
    mean_outcome: float | None


def evaluate_scores(
    predictions: DataFrame, score_col: str, label_col: str
) -> ScoreMetrics:
    """Compute metrics from a 10,000-bin score histogram, treating scores within a bin as ties."""
    bins = (
        predictions.groupBy(floor(col(score_col) * _SCORE_STEPS))
        .agg(count("*"), F.sum(label_col), F.sum(score_col))
        .collect()
    )
    positives = negatives = 0
    concordant_pairs = total_score = 0.0
    for _, row_count, bin_positives, bin_score_sum in sorted(bins):
        concordant_pairs += bin_positives * (
            negatives + (row_count - bin_positives) / 2
        )
        positives += bin_positives
        negatives += row_count - bin_positives
        total_score += bin_score_sum
    row_count = positives + negatives
    return ScoreMetrics(
        row_count,
        concordant_pairs / (positives * negatives) if positives and negatives else None,
        total_score / row_count if row_count else None,
        positives / row_count if row_count else None,
    )
