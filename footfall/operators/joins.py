"""Null-safe joins and salted joins for skewed keys."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from footfall.operators.skew import compute_salt_buckets
from footfall.session import cached, get_parallelism

_ROWS_PER_PINNED_PARTITION = 2_000_000


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality.

    `how` is inner, left, semi or anti; only the left side's key columns are kept. The join does
    not share a shuffle with adjacent operations, so adaptive query execution can split skewed
    partitions or broadcast a side that turns out to be small.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_, [col(a).eqNullSafe(col(b)) for a, b in right_keys.items()]
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


class SaltedRows:
    """Distinct rows with potentially skewed join keys, prepared for salted lookup joins.

    Rows of a hot key are spread across salt buckets, and the matching lookup row is replicated to
    each bucket. Other keys are not split unless there are too many hot keys to list. In that case
    all keys are salted, and lookup rows are replicated only to non-empty buckets. Key counts are
    computed once and reused for all joins.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.rows = rows
        self.keys = keys
        self._pieces = compute_salt_buckets(rows, keys)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join with `lookup`, salting if needed. The result is the same as with `join_on`."""
        if self._pieces is None:
            return join_on(self.rows, lookup, self.keys, how)
        join_keys = [*self.keys, "_salt"]
        return join_on(self._dealt(), self._repeated(lookup), join_keys, how).drop(
            "_salt"
        )

    @contextmanager
    def pinned(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Partition, sort and cache the rows; yield an inner join that shuffles only the lookup.

        Intended for iterative algorithms; join keys must be non-null. The rows stay cached on the
        executors until the context exits, and lost partitions are recomputed.
        """
        join_keys = [*self.keys, *([] if self._pieces is None else ["_salt"])]
        num_partitions = max(
            get_parallelism(self.rows.sparkSession),
            self.rows.count() // _ROWS_PER_PINNED_PARTITION,
        )
        with cached(
            self._dealt()
            .repartition(num_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
        ) as cached_df:
            cached_df.count()
            yield lambda lookup: cached_df.join(self._repeated(lookup), join_keys).drop(
                "_salt"
            )

    def _dealt(self) -> DataFrame:
        if self._pieces is None:
            return self.rows
        salt = pmod(F.hash(*self.rows.columns), self._pieces.count)
        return self.rows.withColumn("_salt", salt)

    def _repeated(self, lookup: DataFrame) -> DataFrame:
        if self._pieces is None:
            return lookup
        if self._pieces.cuts_all_keys:
            return join_on(
                lookup, self._dealt().select(*self.keys, "_salt").distinct(), self.keys
            )
        return lookup.withColumn(
            "_salt", explode(sequence(lit(0), self._pieces.count - 1))
        )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
