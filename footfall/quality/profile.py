"""Column profiling statistics, used as a basis for writing data quality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from footfall.operators.joins import union_by_name
from footfall.quality.rules import nan_as_null, column_types
from footfall.session import create_literal_df


def _to_typed_struct(name: str, value: Column, data_type: DataType) -> Column:
    """Store a value in a struct's string, double or timestamp field to avoid lossy formatting."""
    fields = {
        "text": lit(None).cast("string"),
        "number": lit(None).cast("double"),
        "instant": lit(None).cast("timestamp"),
    }
    if isinstance(data_type, NumericType):
        fields["number"] = value.cast("double")
    elif isinstance(data_type, TimestampType):
        fields["instant"] = value
    else:
        fields["text"] = value.cast("string")
    return struct(
        lit(name).alias("column_name"), *[v.alias(k) for k, v in fields.items()]
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and lengths or ranges per column and struct field.

    All metrics are derived from value counts computed in a single scan.
    """
    types = {
        n: t
        for n, t in column_types(df.schema).items()
        if not isinstance(t, StructType)
    }
    structs = [
        _to_typed_struct(name, nan_as_null(df, name), data_type)
        for name, data_type in types.items()
    ]
    unpivoted = df.select(inline(array(*structs)))
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    zero_counts = create_literal_df(
        df.sparkSession,
        [(name, 0) for name in types],
        "column_name string, count bigint",
    )

    count, number = col("count"), col("number")
    is_missing = col("text").isNull() & number.isNull() & col("instant").isNull()
    string_columns = [
        name for name, data_type in types.items() if isinstance(data_type, StringType)
    ]
    length = when(col("column_name").isin(string_columns), F.length("text"))
    return (
        union_by_name([value_counts, zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("total_rows"),
            F.sum(when(is_missing, count)).alias("null_rows"),
            count_if(~is_missing).alias("distinct_values"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            (F.sum(number * count) / F.sum(when(number.isNotNull(), count))).alias(
                "mean_value"
            ),
        )
    )
