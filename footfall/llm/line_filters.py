"""Length, positional and bitmap filters for pairs of lines that share a prefix token.

An *entry* is one token of a `line`'s prefix, with its position `pos` and the line's summary. The
join key `bucket` is a hash of the token and a set-size class. A similar pair passes the filters at
its first shared token, since none of its overlap precedes it, in the size class of the larger set.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    explode,
    least,
    length,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.llm.jaccard import is_similar
from footfall.llm.line_tokens import SHORT_SET_SIZE

_SIZE_BITS = 31


def candidate_join_condition(threshold: Fraction) -> Column:
    """Build the join condition for entries `a` and `b`, with the most selective filter first."""
    a_size, b_size = col("a.size"), col("b.size")
    size_sum = a_size + b_size
    min_size = least(a_size, b_size)
    diff, odd_diff = (
        col(f"a.{n}").bitwiseXOR(col(f"b.{n}")) for n in ("bits", "odd_bits")
    )

    def can_match(hamming_distance: Column) -> Column:
        return is_similar(
            shiftright(size_sum - hamming_distance, 1), size_sum, threshold
        )

    return (
        (col("a.bucket") == col("b.bucket"))
        & can_match(bit_count(diff))
        & (
            (min_size <= SHORT_SET_SIZE)
            | can_match(bit_count(odd_diff) + bit_count(diff.bitwiseXOR(odd_diff)))
        )
        & is_similar(min_size, size_sum, threshold)
        & is_similar(
            least(a_size - col("a.pos"), b_size - col("b.pos")), size_sum, threshold
        )
        & (col("a.line") != col("b.line"))
    )


def build_prefix_entries(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode line summaries into prefix entries.

    Each token is emitted for its line's size class, and also for the next class if a set that
    large could still match from the token's position onwards. Classes are wide enough that similar
    lines always fall in the same or adjacent classes.
    """
    class_bits = next(
        (n for n in range(1, _SIZE_BITS) if threshold * 2**n >= 1), _SIZE_BITS
    )
    # Non-nullable columns need no per-side null filters, so the self-join reuses a single shuffle.
    columns = ("line", "size", "bits", "odd_bits")
    non_null_lines = lines.select(
        *[zeroifnull(name).alias(name) for name in columns], "prefix"
    )
    # A size class is identified by its exclusive upper bound.
    size = col("size")
    top_bit = length(F.bin("size")) - 1
    limit_bit = top_bit - top_bit % class_bits + class_bits
    limit = call_function("shiftleft", lit(1).cast("long"), limit_bit)
    can_match_next_class = is_similar(size - col("pos"), size + col("limit"), threshold)
    steps = when(can_match_next_class, lit([1, 2**class_bits])).otherwise(lit([1]))
    bucket = shiftrightunsigned(xxhash64("token", col("limit") * col("step")), 32)
    return (
        non_null_lines.withColumn("limit", limit)
        .select(*columns, "limit", posexplode("prefix").alias("pos", "token"))
        .withColumn("step", explode(steps))
        .select(*columns, "pos", bucket.alias("bucket"))
    )


def find_candidate_entries(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the prefix entries that pass the filters against at least one other line.

    The semi join stops at each entry's first match, so large groups of similar lines stay cheap.
    """
    entries = build_prefix_entries(lines, threshold)
    return entries.alias("a").join(
        entries.alias("b"), candidate_join_condition(threshold), "semi"
    )
