"""Business metrics that must be computed consistently across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    lit,
    nanvl,
    try_divide,
    when,
)

# Customer value segments, highest first, each with its minimum lifetime value in cents.
VALUE_SEGMENTS = (("High Value", 100_000), ("Medium Value", 50_000), ("Low Value", 1))
NO_VALUE_SEGMENT = "Browser"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_type(*event_types: str) -> Column:
    """Check whether `event_type` exactly matches one of the given types."""
    return col("event_type").isin(*event_types)


def count_type(event_type: str) -> Column:
    """Count the events that exactly match the given type."""
    return count_if(is_type(event_type))


def is_filled(col_name: str) -> Column:
    """Check whether a string column is non-null and non-empty, and so usable as an identifier."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def nan_to_null(amount: Column | str) -> Column:
    """Replace NaN with null so that aggregates and validation rules skip it."""
    return nanvl(amount, lit(None).cast("double"))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0.0))


def round_to_cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents, masking floating-point error from summation order."""
    return F.round(_to_column(amount) * 100)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if the denominator is 0."""
    return try_divide(numerator, denominator)


def percent(count: Column | str, total: Column | str) -> Column:
    """Return `count` as a percentage of `total`, rounded half up to two decimals.

    Returns null if `total` is 0. Rounding uses integer arithmetic because floating-point division
    can round an exact half the wrong way.
    """
    count = _to_column(count).cast("long")
    total = _to_column(total).cast("long")
    return when(
        total > 0, call_function("div", count * 20_000 + total, total * 2) / 100
    )


def value_segment(lifetime_value: Column | str) -> Column:
    """Map a lifetime value to its customer segment, defaulting to `NO_VALUE_SEGMENT`."""
    cents = round_to_cents(lifetime_value)
    cases = [when(cents >= min_cents, name) for name, min_cents in VALUE_SEGMENTS]
    return coalesce(*cases, lit(NO_VALUE_SEGMENT))
