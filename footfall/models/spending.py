"""Per-user forecast of purchase days and revenue over the next two weeks.

A logistic regression predicts the daily purchase probability. It is trained on a snapshot from two
weeks earlier and calibrated by the actual-to-predicted ratio of a backtest on that snapshot. This
corrects for drift that no single earlier period reveals: the share of one-off visitors among known
users grows with the length of the observation window.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    sequence,
    when,
    zeroifnull,
)

from footfall.functions import utc
from footfall.functions.measures import is_type, safe_divide, sum_or_zero
from footfall.models.classifier import fit_classifier
from footfall.schema import PURCHASE
from footfall.session import materialize, run_concurrently

FORECAST_HORIZON = timedelta(days=14)

# Pseudo-count that smooths a user's revenue per purchase day towards the mean across users.
_PRIOR_DAYS = 5


def _build_user_snapshot(daily_activity: DataFrame, as_of: date) -> DataFrame:
    """Return historical features and forecast-horizon actuals for each user seen by `as_of`."""
    days_ago = datediff(lit(as_of), "date")
    has_purchase = col("bought")
    is_past = days_ago >= 0
    in_horizon = days_ago.between(-FORECAST_HORIZON.days, -1)
    users = daily_activity.groupBy("user_id").agg(
        count_if(is_past & has_purchase).cast("int").alias("past_days"),
        sum_or_zero(when(is_past, col("paid"))).alias("past_revenue"),
        count_if(in_horizon & has_purchase).cast("int").alias("actual_days"),
        sum_or_zero(when(in_horizon, col("paid"))).alias("actual_revenue"),
        count_if(is_past).alias("active_days"),
        F.max(days_ago).alias("days_since_first"),
        F.min(when(is_past, days_ago)).alias("days_since_last"),
    )
    return materialize(users.filter(col("active_days") > 0))


def _predict_purchase_days(train_df: DataFrame) -> Column:
    features = [
        log((col("active_days") - 0.5) / (col("days_since_first") + 8)),
        log((col("past_days") + 0.5) / (col("active_days") + 3)),
        log1p("days_since_last"),
    ]
    user_days = train_df.withColumn(
        "n", explode(sequence(lit(1), lit(FORECAST_HORIZON.days)))
    )
    return FORECAST_HORIZON.days * fit_classifier(
        user_days, col("n") <= col("actual_days"), features
    )


def forecast_spending(
    events: DataFrame, train_start: date, train_end: date
) -> DataFrame:
    """Forecast spending using only `train_start` to `train_end`, and include the later actuals."""
    is_finite = F.abs("revenue") < float("inf")
    daily_activity = materialize(
        events.filter(
            isnotnull("user_id")
            & utc.on_dates(train_start, train_end + FORECAST_HORIZON)
        )
        .groupBy("user_id", utc.date_of().alias("date"))
        .agg(
            bool_or(is_type(PURCHASE)).alias("bought"),
            F.sum(when(is_type(PURCHASE) & is_finite, col("revenue"))).alias("paid"),
        )
    )
    spark = events.sparkSession
    cutoffs = [train_end - lag * FORECAST_HORIZON for lag in range(3)]
    current, *previous = run_concurrently(
        spark, lambda day: _build_user_snapshot(daily_activity, day), cutoffs
    )
    predicted_days, backtest_days = run_concurrently(
        spark, _predict_purchase_days, previous
    )
    (calibration_factor,) = (
        previous[0].agg(safe_divide(F.sum("actual_days"), F.sum(backtest_days))).first()
    )
    forecast_days = least(
        predicted_days * (calibration_factor or 1.0), lit(FORECAST_HORIZON.days)
    )

    past_revenue = greatest("past_revenue", lit(0.0))
    (prior_mean,) = current.agg(
        zeroifnull(avg(safe_divide(past_revenue, "past_days")))
    ).first()
    revenue_per_day = (past_revenue + _PRIOR_DAYS * prior_mean) / (
        col("past_days") + _PRIOR_DAYS
    )
    forecasts = {
        "forecast_days": forecast_days,
        "forecast_revenue": forecast_days * revenue_per_day,
    }
    return current.withColumns(forecasts).drop(
        "active_days", "days_since_first", "days_since_last"
    )


@dataclass(frozen=True)
class ForecastErrorMetrics:
    """Sum of squared errors and bias (predicted total / actual total - 1); None if undefined."""

    error: float | None
    bias: float | None
    run_rate_error: float | None
    run_rate_bias: float | None


def evaluate_spending_forecast(
    forecasts: DataFrame, measure: str, lookback: timedelta
) -> ForecastErrorMetrics:
    """Evaluate the `days` or `revenue` forecast and a per-user run-rate baseline against actuals."""
    actual, metrics = col(f"actual_{measure}"), []
    for estimate in (
        col(f"forecast_{measure}"),
        col(f"past_{measure}") * (FORECAST_HORIZON / lookback),
    ):
        metrics += [
            F.sum(F.pow(estimate - actual, 2)),
            safe_divide(F.sum(estimate), F.sum(actual)) - 1,
        ]
    return ForecastErrorMetrics(*forecasts.agg(*metrics).first())
