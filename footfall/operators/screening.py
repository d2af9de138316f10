"""Bloom filtering to find the rows of a large table that cannot match a key, without a shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from footfall.session import materialize

# The filter has at most 2 ** SCREEN_ROW_BITS rows of 64 bits, regardless of the number of keys.
SCREEN_ROW_BITS = 20

_BITS_PER_KEY = 4


class BloomFilter:
    """A Bloom filter over 64-bit key hashes, stored as a bounded-size broadcast table.

    There are no false negatives, but the false positive rate grows with the number of keys, so
    candidate rows still need an exact join or aggregation.
    """

    def __init__(self, keys_df: DataFrame, key_hash: Column) -> None:
        grouped = keys_df.groupBy(_row_index(key_hash).alias("_screen_row"))
        self._bits = materialize(
            grouped.agg(bit_or(_bit_mask(key_hash)).alias("_screen_bits"))
        )

    def split(
        self, rows: DataFrame, key_hash: Column, let_through: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches.

        Rows that satisfy `let_through` bypass the filter and count as possible matches. The
        condition must not evaluate to null.
        """
        joined = rows.join(
            broadcast(self._bits), _row_index(key_hash) == col("_screen_row"), "left"
        )
        may_match = (
            col("_screen_bits")
            .bitwiseAND(_bit_mask(key_hash))
            .eqNullSafe(_bit_mask(key_hash))
        )
        if let_through is not None:
            may_match |= let_through
        return joined.filter(may_match).select(rows.columns), joined.filter(
            ~may_match
        ).select(rows.columns)


def _row_index(key_hash: Column) -> Column:
    return shiftrightunsigned(key_hash, 64 - SCREEN_ROW_BITS)


def _bit_mask(key_hash: Column) -> Column:
    """Build a key's bit mask for its filter row. Shifts use only the offset's low six bits."""
    offsets = [shiftright(F.hash(key_hash), 6 * n) for n in range(_BITS_PER_KEY)]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
