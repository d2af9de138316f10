"""Week-ahead hourly traffic forecast: a per-category level times a shared weekly seasonality."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    map_from_entries,
    posexplode,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from footfall.functions import utc
from footfall.functions.literals import double_array
from footfall.session import materialize

HOURS_PER_WEEK = 7 * 24

# Exponential decay factor for the level: each week's weight relative to the following week.
WEEKLY_DECAY = 0.6


def _weekly_seasonality(history: DataFrame, weeks: int) -> np.ndarray:
    """Return each hour's share of weekly events: day-of-week share times hour-of-day share.

    Both are medians over the history, so past spikes and outages do not carry into the forecast.
    """
    counts = np.zeros(weeks * HOURS_PER_WEEK)
    for hour, event_count in history.groupBy("hour").agg(F.sum("events")).collect():
        counts[hour] = event_count

    def estimate_shares(periods: np.ndarray) -> np.ndarray:
        shares = [period / period.sum() for period in periods if period.any()]
        if not shares:
            return np.full(periods.shape[1], 1 / periods.shape[1])
        medians = np.median(shares, axis=0)
        return medians / medians.sum() if medians.any() else np.mean(shares, axis=0)

    day_shares = estimate_shares(counts.reshape(weeks, 7, 24).sum(axis=2))
    return np.outer(day_shares, estimate_shares(counts.reshape(-1, 24))).ravel()


def forecast_traffic(
    events: DataFrame, first_day: date, weeks: int = 8, min_events: int = 100
) -> DataFrame:
    """Forecast every hour of the week from `first_day` for each category with enough history.

    The result includes `forecast`, a `flat` baseline (the historical mean) and the `actual` event
    count observed so far.
    """
    start = utc.midnight(first_day)
    hour, count = col("hour"), col("events")
    hours_from_start = utc.period_number("timestamp", utc.HOUR) - utc.period_number(
        start, utc.HOUR
    )
    hourly_counts = materialize(
        events.filter(
            utc.on_dates(first_day - weeks * utc.WEEK, first_day + utc.WEEK - utc.DAY)
        )
        .dropna(subset="category")
        .groupBy("category", hours_from_start.cast("int").alias("hour"))
        .agg(F.count("*").alias("events"))
    )
    seasonality = _weekly_seasonality(hourly_counts.filter(hour < 0), weeks)

    weeks_ago = floor((-hour - 1) / HOURS_PER_WEEK)
    weight = F.pow(lit(WEEKLY_DECAY), weeks_ago) / sum(
        WEEKLY_DECAY**lag for lag in range(weeks)
    )
    actuals = map_from_entries(collect_list(when(hour >= 0, struct(hour, count))))
    return (
        hourly_counts.groupBy("category")
        .agg(
            F.sum(when(hour < 0, count)).alias("history"),
            F.sum(when(hour < 0, count * weight)).alias("level"),
            actuals.alias("actuals"),
        )
        .filter(col("history") >= min_events)
        .select("*", posexplode(double_array(seasonality)).alias("hour", "share"))
        .select(
            "category",
            timestamp_seconds(unix_seconds(start) + hour * 3600).alias("hour_start"),
            zeroifnull(col("actuals")[hour]).alias("actual"),
            (col("level") * col("share")).alias("forecast"),
            (col("history") / (weeks * HOURS_PER_WEEK)).alias("flat"),
        )
    )


@dataclass(frozen=True)
class ForecastError:
    """Total absolute error of the forecast and of the flat baseline; None for empty input."""

    forecast: float | None
    flat: float | None


def forecast_error(forecasts: DataFrame) -> ForecastError:
    """Evaluate the forecast and the flat baseline against actuals."""
    errors = [F.sum(F.abs(col(name) - col("actual"))) for name in ("forecast", "flat")]
    return ForecastError(*forecasts.agg(*errors).first())
