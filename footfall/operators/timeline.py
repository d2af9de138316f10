"""As-of lookups, time range sums and interval sessionization, all without range joins.

A range join such as "events of the same user within a week" is quadratic for highly active users.
These operators instead union both sides into one timeline per key and scan it once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from footfall.functions import utc
from footfall.operators.joins import union_by_name
from footfall.operators.windows import SlicedWindow


def lookup_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Look up the latest event's value as of each distinct key and `timestamp` in `probes`.

    Events at the probe's exact timestamp are included, and ties resolve to the smallest value.
    The result has the keys, `timestamp` and `output_col`, which is null if no event matches.
    """
    timeline = union_by_name(
        [
            events.select(
                *keys, "timestamp", lit(False).alias("is_probe"), value.alias("mark")
            ),
            probes.select(*keys, "timestamp", lit(True).alias("is_probe")),
        ]
    )
    deduplicated = timeline.groupBy(*keys, "timestamp", "is_probe").agg(
        F.min("mark").alias("mark")
    )
    window = SlicedWindow.over_time(timeline, keys, ["timestamp", "is_probe"])
    scanned = window.scan(deduplicated, previous={output_col: col("mark")})
    return scanned.filter("is_probe").select(*keys, "timestamp", output_col)


def with_range_sums(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    before: timedelta | None = timedelta(0),
    after: timedelta = timedelta(0),
) -> DataFrame:
    """Add to each probe the sums of its key's events in [timestamp - before, timestamp + after].

    `before=None` makes the lookback unbounded. Sums are 0 if no events are in range. Both sides
    need a non-null `timestamp`, and probe rows must be distinct. Each event's amounts are added to
    a running sum when it enters the range and subtracted when it leaves, so they must be integers
    or decimals to cancel exactly.
    """

    def build_delta(timestamp: Column, sign: int) -> Column:
        signed = [
            (amount if sign > 0 else -amount).alias(n) for n, amount in amounts.items()
        ]
        return struct(timestamp.alias("timestamp"), *signed)

    delta_exprs = [build_delta(utc.shift_timestamp("timestamp", -after), 1)]
    if before is not None:
        delta_exprs.append(
            build_delta(utc.shift_timestamp("timestamp", before + utc.MICROSECOND), -1)
        )
    deltas = (
        events.select(*keys, inline(array(*delta_exprs)))
        .groupBy(*keys, "timestamp")
        .agg(*[F.sum(name).alias(name) for name in amounts])
    )
    timeline = union_by_name(
        [
            probes.withColumn("is_probe", lit(True)),
            deltas.withColumn("is_probe", lit(False)),
        ]
    )
    all_keys = probes.select(*keys).union(events.select(*keys))
    window = SlicedWindow.over_time(all_keys, keys, ["timestamp", "is_probe"])
    scanned = window.scan(timeline, running={name: col(name) for name in amounts})
    sums = [zeroifnull(name).alias(name) for name in amounts]
    return scanned.filter("is_probe").select(*probes.columns, *sums)


def sessionize_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
) -> DataFrame:
    """Group intervals at most `gap` apart into sessions, adding `chain_number` and `chain_start`.

    This uses a regular window per key, so events must be pre-aggregated to one interval per key
    and time bucket of length `gap`. The number of intervals per key is then bounded by the time
    range, regardless of event volume.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        col(start_col) > utc.shift_timestamp(max_previous_end, gap), lit(True)
    )
    return (
        intervals.withColumn("_opens", is_session_start)
        .withColumns(
            {
                "chain_number": count_if("_opens").over(window),
                "chain_start": F.max(when(col("_opens"), col(start_col))).over(window),
            }
        )
        .drop("_opens")
    )
