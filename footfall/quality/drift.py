"""Measure drift in numeric and categorical columns between current events and a baseline.

Both datasets are first reduced to column statistics: a row count per categorical value, and a count
and sum per amount column. These are additive, so they can be combined across days or kept as
streaming state.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    log,
    when,
    zeroifnull,
)

from footfall.functions import utc
from footfall.functions.measures import safe_divide, nan_to_null
from footfall.operators.joins import union_by_name
from footfall.operators.windows import SlicedWindow
from footfall.session import create_literal_df, materialize

# Amount columns are compared by mean, categorical columns by relative value frequencies.
AMOUNT_COLUMNS = ("price", "revenue")
CATEGORICAL_COLUMNS = ("event_type", "device_type", "category")

_STATS_SCHEMA = "column_name string, value string, rows bigint, total double"


def shared_columns(current: DataFrame, baseline: DataFrame) -> list[str]:
    """Return the monitored columns present in both DataFrames; only those can be compared."""
    monitored_cols = (*AMOUNT_COLUMNS, *CATEGORICAL_COLUMNS)
    return [
        name
        for name in monitored_cols
        if name in current.columns and name in baseline.columns
    ]


def compute_column_stats(
    events: DataFrame, columns: Collection[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `rows` per categorical value, and `rows` and `total` per amount column, by group.

    Batch input is pre-aggregated by the categorical columns so that fewer rows are unpivoted.
    Streams skip this step because they allow only one aggregation. If `by` is empty, the amount
    columns are reported even when there are no events.
    """
    amount_cols = [name for name in columns if name in AMOUNT_COLUMNS]
    categorical_cols = [name for name in columns if name not in AMOUNT_COLUMNS]
    measures = {
        "events": lit(1),
        **{
            f"{name}_rows": nan_to_null(name).isNotNull().cast("int")
            for name in amount_cols
        },
        **{f"{name}_total": nan_to_null(name) for name in amount_cols},
    }
    if events.isStreaming:
        partial_stats = events.withColumns(measures)
    else:
        partial_stats = events.groupBy(*by, *categorical_cols).agg(
            *[F.sum(v).alias(n) for n, v in measures.items()]
        )

    null = lit(None)
    structs = [
        *[F.struct(lit(name), name, "events", null) for name in categorical_cols],
        *[
            F.struct(lit(name), null, f"{name}_rows", f"{name}_total")
            for name in amount_cols
        ],
    ]
    stats_array = array(
        *[struct.cast(f"struct<{_STATS_SCHEMA}>") for struct in structs]
    )
    unpivoted = partial_stats.select(
        *by, inline(stats_array.cast(f"array<struct<{_STATS_SCHEMA}>>"))
    )
    if not by:
        default_rows = [(name, None, 0, None) for name in amount_cols]
        unpivoted = unpivoted.union(
            create_literal_df(events.sparkSession, default_rows, _STATS_SCHEMA)
        )
    return (
        unpivoted.filter(
            col("column_name").isin(*AMOUNT_COLUMNS) | col("value").isNotNull()
        )
        .groupBy(*by, "column_name", "value")
        .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    )


def _join_column_stats(
    current: DataFrame, baseline: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Align two sets of column statistics by value, with nulls where one side lacks the value."""
    renamed_dfs = [
        current.withColumnsRenamed({"rows": "rows_now", "total": "total_now"}),
        baseline.withColumnsRenamed({"rows": "rows_then", "total": "total_then"}),
    ]
    sums = [
        F.sum(n).alias(n) for n in ("rows_now", "total_now", "rows_then", "total_then")
    ]
    return union_by_name(renamed_dfs).groupBy(*by, "column_name", "value").agg(*sums)


def compare_column_stats(
    current: DataFrame, baseline: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return drift `metric` and `value` rows for each group present in both sets of statistics.

    `<amount>_drift_pct` is the absolute difference in means as a percentage of the signed baseline
    mean. `<categorical>_kl_divergence` sums p * ln(p / q) over the values common to both sides.
    It can be negative because p and q are proportions of all non-null rows, and it is omitted if
    there are no common values.
    """
    current_count = col("rows_now")
    baseline_count = col("rows_then")
    n_current = F.sum(current_count)
    n_baseline = F.sum(baseline_count)
    current_mean = safe_divide(F.sum("total_now"), n_current)
    baseline_mean = safe_divide(F.sum("total_then"), n_baseline)
    mean_drift = safe_divide(F.abs(current_mean - baseline_mean), baseline_mean) * 100

    # With p = current_count / n_current and q = baseline_count / n_baseline, the totals factor out
    # of the sum, which avoids joining them back to every value.
    common_count = F.sum(when(baseline_count.isNotNull(), current_count))
    weighted_log_sum = F.sum(
        current_count * log(safe_divide(current_count, baseline_count))
    )
    divergence = safe_divide(
        weighted_log_sum + common_count * log(safe_divide(n_baseline, n_current)),
        n_current,
    )

    is_amount = col("column_name").isin(*AMOUNT_COLUMNS)
    suffix = when(is_amount, "_drift_pct").otherwise("_kl_divergence")
    return (
        _join_column_stats(current, baseline, by)
        .groupBy(*by, "column_name")
        .agg(
            when(is_amount, mean_drift).otherwise(divergence).alias("value"),
            common_count.alias("common"),
        )
        .dropna(subset="common")
        .select(*by, concat("column_name", suffix).alias("metric"), "value")
    )


def drift_metrics(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute drift metrics between current and baseline events, scanning each input once."""
    columns = shared_columns(current, baseline)
    return compare_column_stats(
        compute_column_stats(current, columns), compute_column_stats(baseline, columns)
    )


def daily_drift(events: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compute each date's drift against a rolling baseline of the preceding `lookback_days`."""
    dated_events = events.dropna(subset="timestamp").withColumn("date", utc.date_of())
    daily_stats = materialize(
        compute_column_stats(dated_events, shared_columns(events, events), by=["date"])
    )
    target_dates = array(
        *[date_add("date", offset) for offset in range(1, lookback_days + 1)]
    )
    return compare_column_stats(
        daily_stats, daily_stats.withColumn("date", explode(target_dates)), by=["date"]
    )


def compare_value_frequencies(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare each categorical value's count and share, and classify it as common, new or gone."""
    columns = [
        name
        for name in shared_columns(current, baseline)
        if name in CATEGORICAL_COLUMNS
    ]
    value_counts = materialize(
        _join_column_stats(
            compute_column_stats(current, columns),
            compute_column_stats(baseline, columns),
            by=(),
        )
    )
    column_totals = value_counts.groupBy("column_name").agg(
        F.sum("rows_now").alias("all_now"), F.sum("rows_then").alias("all_then")
    )
    current_count = zeroifnull("rows_now")
    baseline_count = zeroifnull("rows_then")
    return value_counts.join(broadcast(column_totals), "column_name").select(
        "column_name",
        "value",
        current_count.alias("current_rows"),
        baseline_count.alias("reference_rows"),
        safe_divide(current_count, "all_now").alias("current_share"),
        safe_divide(baseline_count, "all_then").alias("reference_share"),
        when(baseline_count == 0, "new")
        .when(current_count == 0, "gone")
        .otherwise("common")
        .alias("status"),
    )


def distribution_drift(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance per category and amount column."""
    tagged_dfs = [
        df.select("category", *AMOUNT_COLUMNS, lit(is_current).alias("is_current"))
        for df, is_current in ((current, True), (baseline, False))
    ]
    keys = ["category", "column_name"]
    counts = (
        union_by_name(tagged_dfs)
        .unpivot(
            ["category", "is_current"], list(AMOUNT_COLUMNS), "column_name", "amount"
        )
        .dropna(subset=["category", "amount"])
        .groupBy(*keys, "amount")
        .agg(
            count_if("is_current").alias("now"),
            count_if(~col("is_current")).alias("then"),
        )
    )
    cumulative = SlicedWindow.over_numbers(keys, "amount").scan(
        counts,
        running={"now_so_far": col("now"), "then_so_far": col("then")},
        overall={"current_values": col("now"), "reference_values": col("then")},
    )
    cdf_diff = F.abs(
        safe_divide("now_so_far", "current_values")
        - safe_divide("then_so_far", "reference_values")
    )
    return (
        cumulative.groupBy(*keys, "current_values", "reference_values")
        .agg(F.max(cdf_diff).alias("ks_distance"))
        .dropna(subset="ks_distance")
    )
