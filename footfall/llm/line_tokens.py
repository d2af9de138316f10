"""Tokenize lines into word sets ordered by ascending frequency, using only built-in functions."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    call_function,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.llm.documents import document_key
from footfall.session import settings_for_now, store

# Words are hashed into 2 ** COUNTER_BITS counters, which bounds each task's lookup table at one
# byte per counter. Collisions can overestimate a word's frequency, which costs time but never loses
# a match: the join is exact under any token order that is consistent across lines.
COUNTER_BITS = 21

# One 64-bit bitmap is selective enough for sets up to this size. Larger sets get a second one.
SHORT_SET_SIZE = 64

_BINS_PER_DOUBLING = 6
_MAX_BIN = 127
_BIN_SHIFT = 56
_PAGE_BITS = 11

# Size the aggregation's first-level fast hash map to hold all the counters that a task sees.
_HIGH_CARDINALITY_AGG_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"
}

# Characters replaced before lowercasing and splitting on spaces: other whitespace, and the two
# uppercase letters that `lower` does not map one-to-one.
_CHAR_REPLACEMENTS = {
    "\t": " ",
    "\x0b": " ",
    "\x0c": " ",
    "\r": " ",
    "Σ": "σ",
    "İ": "i",
}


def normalize_text(text: Column) -> Column:
    """Lowercase text character by character and replace whitespace within lines with spaces.

    Invalid UTF-8 bytes are treated as U+FFFD.
    """
    has_special_chars = greatest(
        *[text.contains(character) for character in _CHAR_REPLACEMENTS]
    )
    replaced = translate(
        text, "".join(_CHAR_REPLACEMENTS), "".join(_CHAR_REPLACEMENTS.values())
    )
    return lower(when(has_special_chars, replaced).otherwise(text))


def explode_lines(docs: DataFrame, text: Column) -> DataFrame:
    """Return one row per line, with its `place` (document key and line number) and `text`."""
    lines = posexplode(split(text, "\n")).alias("number", "text")
    numbered = docs.select(document_key(), "text").select("key", lines)
    return numbered.select(struct("key", "number").alias("place"), "text")


def word_hashes(line: Column) -> Column:
    """Return the 64-bit hash of each word in a normalized line."""
    hashes = transform(split(line, " "), lambda word: xxhash64(word))
    return array_remove(hashes, xxhash64(lit("")))


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return the `place` and word hashes (`words`) of each non-blank line.

    Frequency bins and tokens both derive from this result, so caching it avoids splitting the
    texts twice.
    """
    lines = explode_lines(docs, normalize_text(col("text"))).filter(trim("text") != "")
    return lines.select("place", word_hashes(col("text")).alias("words"))


def _counter_index(word: Column, counter_bits: int) -> Column:
    return shiftrightunsigned(word, 64 - counter_bits)


def compute_frequency_bins(
    docs: DataFrame, counter_bits: int = COUNTER_BITS
) -> DataFrame:
    """Return a single row whose `grades` array holds each counter's log-scale frequency bin."""
    spark = docs.sparkSession
    words = hash_lines(docs).select(explode("words").alias("word"))
    counters = words.select(_counter_index(col("word"), counter_bits).alias("counter"))
    # The union below adds one row per counter so that unused ones get a slot too. Subtract it here.
    count = greatest(F.count("*") - 1, lit(1))
    freq_bin = least(floor(log2(count) * _BINS_PER_DOUBLING), lit(_MAX_BIN))
    entries = sort_array(collect_list(shiftleft("counter", 8) + col("grade")))
    pages = (
        counters.union(spark.range(1 << counter_bits))
        .groupBy("counter")
        .agg(freq_bin.alias("grade"))
        .repartition(shiftright("counter", _PAGE_BITS))
        .groupBy(shiftright("counter", _PAGE_BITS).alias("page"))
        .agg(
            transform(entries, lambda entry: (entry % 256).cast("byte")).alias("grades")
        )
    )
    sorted_pages = sort_array(collect_list(struct("page", "grades")))
    with settings_for_now(spark, _HIGH_CARDINALITY_AGG_CONF):
        return store(
            pages.agg(flatten(sorted_pages["grades"]).alias("grades")), "word-grades"
        )


def tokenize_lines(
    docs: DataFrame, freq_bins: DataFrame, counter_bits: int = COUNTER_BITS
) -> DataFrame:
    """Return each non-blank line's `place` and `tokens` (frequency bin, then 56 hash bits)."""

    def encode_token(word: Column) -> Column:
        freq_bin = zeroifnull(
            col("grades")[_counter_index(word, counter_bits)].cast("long")
        )
        hash_bits = word.bitwiseAND((1 << _BIN_SHIFT) - 1)
        return shiftleft(freq_bin, _BIN_SHIFT).bitwiseOR(hash_bits)

    lines = hash_lines(docs).withColumn("grades", freq_bins.scalar())
    return lines.select("place", transform("words", encode_token).alias("tokens"))


def summary(tokens_col: str, threshold: Fraction) -> dict[str, Column]:
    """Build the columns that the filters need from an ascending array of distinct tokens.

    Similar sets always share a token in their `prefix`. Each token flips one bit of the 64-bit
    bitmap `bits`, so the Hamming distance is a lower bound on the number of differing tokens. Sets
    larger than `SHORT_SET_SIZE` also get `odd_bits`, built from odd tokens only, which splits the
    bitmap into two.
    """

    def flip_bit(mask: Column, bit: Column, token: Column) -> Column:
        return mask.bitwiseXOR(call_function("shiftleft", bit, F.hash(token)))

    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    odd_bits = aggregate(
        tokens_col, zero, lambda mask, t: flip_bit(mask, t.bitwiseAND(1), t)
    )
    size = F.size(tokens_col).cast("long")
    max_distance = 1 - threshold
    prefix_len = (
        floor(size * max_distance.numerator / max_distance.denominator).cast("int") + 1
    )
    return {
        "size": size,
        "digest": xxhash64(tokens_col),
        "bits": aggregate(
            tokens_col, zero, lambda mask, token: flip_bit(mask, one, token)
        ),
        "odd_bits": when(size > SHORT_SET_SIZE, odd_bits).otherwise(zero),
        "prefix": transform(
            F.slice(tokens_col, 1, prefix_len), lambda token: F.hash(token)
        ),
    }
