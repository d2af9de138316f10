"""Skew-resistant ordered window functions.

A regular window sorts all rows of a key in one task, which fails when a guest account or bot
produces a third of the traffic. Here the ordered rows of a hot key are split into *slices*. Each
slice is aggregated to a one-row summary, a window over the summaries computes the values carried
over from preceding slices, and those values are prepended to the slice as a seed row. Each window
partition of the input rows therefore covers only one slice of one key. A non-hot key is a single
slice with no seed row, so it costs the same as in a regular window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    last,
    lit,
    log1p,
    max_by,
    monotonically_increasing_id,
    rint,
    shiftright,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.operators.joins import union_by_name
from footfall.operators.skew import find_hot_keys
from footfall.session import materialize

SLICE = "slice"

# When slicing by row count, each slice holds at most 2 ** SLICE_ROW_BITS rows.
SLICE_ROW_BITS = 13

_SLICES_PER_E_FOLD = 1024

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by `keys` and sorted by `order` ascending, with hot keys sliced.

    Keys that match `is_hot` are sliced; if it is None, none are. `slice_number` must be
    non-decreasing in the sort order. If it is None, rows are sliced by count, regardless of how
    the sort values are distributed.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_number: Column | None
    is_hot: Column | None

    @classmethod
    def over_time(
        cls, events: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> SlicedWindow:
        """Create a window that slices the hot keys of `events`, for any rows derived from it."""
        return cls(keys, order_by, None, find_hot_keys(events, keys))

    @classmethod
    def over_numbers(cls, keys: Sequence[str], value_col: str) -> SlicedWindow:
        """Create a window that slices a numeric column into log-scale buckets about 0.1% wide.

        A fixed number of these buckets covers the full range of doubles.
        """
        signed_log = signum(value_col) * log1p(F.abs(value_col))
        return cls(keys, [value_col], rint(signed_log * _SLICES_PER_E_FOLD), lit(True))

    def scan(
        self,
        rows: DataFrame,
        previous: Mapping[str, Column] | None = None,
        running: Mapping[str, Column] | None = None,
        overall: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add `slice` and one column per named expression in a single pass.

        previous: the expression's last non-null value in the key's preceding rows.
        running: its cumulative sum over the key's rows, including the current row.
        overall: its sum over all rows of the key, which is exact for integers.

        Rows must be unique on the key and order columns, so aggregate duplicates first. This also
        prevents duplicates from overloading a single slice.
        """
        previous, running, overall = previous or {}, running or {}, overall or {}
        exprs = {"_is_row": lit(True), **previous, **running, **overall}
        sliced = self._sliced(rows).withColumns(exprs)
        if self.is_hot is not None:
            hot_rows = sliced.filter(isnotnull(SLICE))
            sliced = union_by_name(
                [sliced, self._seeds(hot_rows, [*previous], [*running], [*overall])]
            )

        window = Window.partitionBy(*self.keys, SLICE).orderBy("_is_row", *self.order)
        preceding = window.rowsBetween(*_PRECEDING_FRAME)
        cumulative = window.rowsBetween(*_CUMULATIVE_FRAME)
        scanned = sliced.withColumns(
            {
                **{n: last(n, ignorenulls=True).over(preceding) for n in previous},
                **{n: F.sum(n).over(cumulative) for n in running},
                **{
                    n: F.sum(n).over(window.rowsBetween(*_UNBOUNDED_FRAME))
                    for n in overall
                },
            }
        )
        return scanned.filter("_is_row").drop("_is_row")

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add the `slice` column, which is null for keys that are not sliced."""
        if self.is_hot is None:
            return rows.withColumn(SLICE, lit(None).cast("int"))
        if self.slice_number is not None:
            return rows.withColumn(SLICE, when(self.is_hot, self.slice_number))
        sort_cols = [*self.keys, *self.order, xxhash64(*rows.columns)]
        hot_rows = (
            rows.filter(self.is_hot)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        slice_number = shiftright(monotonically_increasing_id(), SLICE_ROW_BITS)
        return union_by_name(
            [
                rows.filter(~self.is_hot),
                materialize(hot_rows.withColumn(SLICE, slice_number)),
            ]
        )

    def _seeds(
        self,
        sliced: DataFrame,
        previous: list[str],
        running: list[str],
        overall: list[str],
    ) -> DataFrame:
        """Build one seed row per slice that summarises the key's rows outside that slice."""
        sort_key = struct(*self.order)
        summaries = sliced.groupBy(*self.keys, SLICE).agg(
            *[max_by(n, when(col(n).isNotNull(), sort_key)).alias(n) for n in previous],
            *[F.sum(n).alias(n) for n in (*running, *overall)],
        )
        window = Window.partitionBy(*self.keys).orderBy(SLICE)
        preceding = window.rowsBetween(*_PRECEDING_FRAME)
        unbounded = window.rowsBetween(*_UNBOUNDED_FRAME)
        return summaries.withColumns(
            {
                **{n: last(n, ignorenulls=True).over(preceding) for n in previous},
                **{n: F.sum(n).over(preceding) for n in running},
                **{n: F.sum(n).over(unbounded) - zeroifnull(n) for n in overall},
                "_is_row": lit(False),
            }
        )
