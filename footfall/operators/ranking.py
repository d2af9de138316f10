"""Top-N per group, exact ranks and exact medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, row_number

from footfall.operators.windows import SlicedWindow


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based `rank` column.

    For a `limit` of up to 1,000, Spark applies the group limit in each task before the shuffle,
    so a large group costs no more than a small one.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def compute_rank_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the equal, smaller and total values for each distinct non-null number in a group.

    The output columns are the keys, `value_col`, `rows_at`, `rows_below` and `rows_in_group`.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("rows_at"))
    )
    ranked = SlicedWindow.over_numbers(keys, value_col).scan(
        counts,
        running={"rows_through": col("rows_at")},
        overall={"rows_in_group": col("rows_at")},
    )
    rows_below = (col("rows_through") - col("rows_at")).alias("rows_below")
    return ranked.select(*keys, value_col, "rows_at", rows_below, "rows_in_group")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values.

    For an even count, the two middle values are averaged. Unlike the built-in exact percentile,
    this never holds all of a group's values in memory.
    """
    rows_below = col("rows_below")
    group_size = col("rows_in_group")
    is_middle = (rows_below * 2 <= group_size) & (
        (rows_below + col("rows_at")) * 2 >= group_size
    )
    middle_values = compute_rank_counts(df, keys, value_col).filter(is_middle)
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(output_col))
