"""Entry points that run each model on a dataset.

Models with a holdout period log their evaluation metrics and attach them as metadata on the
prediction column, for example `result.schema["score"].metadata`.
"""

from __future__ import annotations

import logging
from dataclasses import asdict
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from footfall.functions import utc
from footfall.models import (
    anomalies,
    churn,
    clusters,
    forecast,
    lift,
    pricing,
    propensity,
)
from footfall.models.classifier import evaluate_scores
from footfall.models.recommendations import Recommender
from footfall.models.spending import forecast_spending, evaluate_spending_forecast
from footfall.session import materialize
from footfall.sources.dataset import AS_OF, FIRST_DAY, store_events

log = logging.getLogger(__name__)

# Models are trained up to and including this day, and evaluated on the following two weeks.
LAST_TRAINING_DAY = AS_OF - 2 * utc.WEEK


def _with_metrics_metadata(df: DataFrame, column: str, metrics: Any) -> DataFrame:
    log.info("Quality of %s: %s", column, metrics)
    return df.withMetadata(column, asdict(metrics))


def purchase_propensity(
    spark: SparkSession, data_dir: str, last_training_day: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Predict the purchase probability of each session started after the training period."""
    events = store_events(spark, data_dir)
    scored = propensity.purchase_propensity(events, last_training_day + utc.DAY)
    return _with_metrics_metadata(
        scored, "score", evaluate_scores(scored, "score", "purchased")
    )


def churn_risk(
    spark: SparkSession, data_dir: str, last_training_day: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Predict each recently active user's risk of being inactive for the next two weeks."""
    scored = churn.churn_risk(store_events(spark, data_dir), last_training_day)
    return _with_metrics_metadata(
        scored, "risk", evaluate_scores(scored, "risk", "churned")
    )


def user_spending_forecast(
    spark: SparkSession, data_dir: str, last_training_day: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Forecast each existing user's purchase days and revenue for the two-week holdout period."""
    forecasts = forecast_spending(
        store_events(spark, data_dir), FIRST_DAY, last_training_day
    )
    for measure in ("days", "revenue"):
        metrics = evaluate_spending_forecast(
            forecasts, measure, last_training_day - FIRST_DAY + utc.DAY
        )
        forecasts = _with_metrics_metadata(forecasts, f"forecast_{measure}", metrics)
    return forecasts


def product_recommendations(
    spark: SparkSession, data_dir: str, last_training_day: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Recommend ten unseen products to each user in the training period."""
    events = store_events(spark, data_dir)
    recommender = Recommender(events.filter(utc.on_dates(None, last_training_day)))
    recs = materialize(recommender.recommend())
    test_events = events.filter(utc.on_dates(last_training_day + utc.DAY, None))
    return _with_metrics_metadata(
        recs, "score", recommender.hit_report(recs, test_events)
    )


def user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity counts and behavioural segment."""
    clustered = clusters.cluster_users(store_events(spark, data_dir))
    for cluster in sorted(clusters.describe_clusters(clustered).collect()):
        log.info("User cluster: %s", cluster.asDict())
    return clustered


def traffic_forecast(
    spark: SparkSession, data_dir: str, first_day: date = AS_OF - utc.WEEK + utc.DAY
) -> DataFrame:
    """Forecast one week of hourly traffic per category from the previous eight weeks."""
    forecasts = forecast.forecast_traffic(store_events(spark, data_dir), first_day)
    return _with_metrics_metadata(
        forecasts.drop("flat"), "forecast", forecast.forecast_error(forecasts)
    )


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's anomaly score and the reason for it."""
    return anomalies.session_anomaly_scores(store_events(spark, data_dir))


def campaign_incremental_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's incremental purchases within a week of first exposure."""
    return lift.incremental_lift(store_events(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return pricing.price_elasticity(store_events(spark, data_dir))
