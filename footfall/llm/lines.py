"""Remove duplicate and near-duplicate lines using an exact set-similarity join.

The join follows Xiao et al. (WWW 2008) and uses only built-in functions. Lines are joined on the
rare words in their prefixes, pruned by length, positional and bitmap filters, and verified on their
full word sets. One earlier match is enough to remove a line, so groups are never expanded into all
pairs: identical sets are deduplicated to their first line before the join, and the rest are first
matched against a small sample of earlier lines. Only lines that remain unmatched are compared with
all their candidates.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    getbit,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
    zeroifnull,
)

from footfall.llm import line_tokens
from footfall.llm.documents import unwrap_documents, wrap_documents
from footfall.llm.jaccard import exact_threshold, is_similar
from footfall.llm.line_filters import candidate_join_condition, find_candidate_entries
from footfall.llm.line_tokens import COUNTER_BITS, normalize_text
from footfall.operators.joins import union_by_name
from footfall.operators.ranking import top_per_group
from footfall.operators.screening import BloomFilter
from footfall.session import cached, settings_for_now, store

# Factor by which the sample of earlier lines grows on each pass.
_WIDENING = 16

# The intermediate tables hold hashes, which do not benefit from Parquet dictionary encoding.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


def drop_near_duplicate_lines(
    docs: DataFrame, similarity: float = 0.8, counter_bits: int = COUNTER_BITS
) -> DataFrame:
    """Remove lines from `text` whose word set reaches Jaccard `similarity` with an earlier line.

    Lines are split on line feeds, and words are compared in lowercase. Lines are ordered by
    `doc_id` (nulls last, ties broken by text hash), then by line number. An earlier line counts as
    a match even if it is itself removed. Blank lines are always kept, null text stays null, and
    duplicate rows are treated as one document and get the same result. All rows are returned, with
    `n_lines` and `n_removed` added or replaced. Empty input returns an empty DataFrame.
    """
    threshold = exact_threshold(similarity)
    with settings_for_now(docs.sparkSession, _NO_DICTIONARY_OPTIONS):
        with cached(line_tokens.hash_lines(docs)):
            unique_lines = store(
                _deduplicate_word_sets(docs, threshold, counter_bits), "line-sets"
            )
        candidates = store(
            _candidates_with_positions(unique_lines, threshold), "line-suspects"
        )
        entries = store(_prune_redundant_buckets(candidates), "line-meetings")
        word_sets = store(_load_word_sets(docs, entries), "line-words")
        duplicates = _find_duplicate_lines(entries, word_sets, threshold)
    return _rebuild_texts(docs, _kept_line_numbers(unique_lines, duplicates))


def _deduplicate_word_sets(
    docs: DataFrame, threshold: Fraction, counter_bits: int
) -> DataFrame:
    """Return a `line` id, the earliest `place` and the summary for each distinct word set."""
    freq_bins = line_tokens.compute_frequency_bins(docs, counter_bits)
    summaries = (
        line_tokens.tokenize_lines(docs, freq_bins, counter_bits)
        .withColumn("tokens", sort_array(array_distinct("tokens")))
        .withColumns(line_tokens.summary("tokens", threshold))
    )
    unique_lines = top_per_group(
        summaries, ["digest", "bits", "odd_bits", "size"], ["place"], 1
    )
    line_id = monotonically_increasing_id().alias("line")
    return unique_lines.select(line_id, "place", "size", "bits", "odd_bits", "prefix")


def _candidates_with_positions(
    unique_lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate prefix entries with their line's `place` and preceding token (`before`)."""
    candidates = store(find_candidate_entries(unique_lines, threshold), "line-entries")
    joined = candidates.join(unique_lines.select("line", "place", "prefix"), "line")
    return joined.withColumn("before", get("prefix", col("pos") - 1)).drop("prefix")


def _prune_redundant_buckets(entries: DataFrame) -> DataFrame:
    """Drop buckets that cannot produce new candidate pairs, and add the bucket size as `crowd`.

    If all entries have the same preceding token, their lines are already paired on that token.
    """
    is_needed = (F.min("pos") == 0) | (F.min("before") != F.max("before"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("crowd"), is_needed.alias("needed")
    )
    return entries.join(buckets.filter("needed").drop("needed"), "bucket")


def _load_word_sets(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """Reload the `words` of each candidate `line` from its source document."""
    candidates = entries.select("line", "place").distinct()
    location_hash = xxhash64("place")
    texts = line_tokens.explode_lines(docs, col("text"))
    texts, _ = BloomFilter(entries, location_hash).split(texts, location_hash)
    lines = top_per_group(texts, ["place"], ["place"], 1).join(candidates, "place")
    words = array_distinct(line_tokens.word_hashes(normalize_text(col("text"))))
    return lines.select("line", words.alias("words"))


def _find_duplicate_lines(
    entries: DataFrame, word_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the `line` id and `place` of every line that is similar to an earlier one."""
    max_bucket_size = entries.agg(F.max("crowd")).first()[0] or 1
    strides = [
        _WIDENING**n for n in range(int(math.log(max_bucket_size, _WIDENING)), -1, -1)
    ]
    # A pair that also shares the preceding token is already generated for that token.
    is_new_pair = ~col("a.before").eqNullSafe(col("b.before")) | (col("a.pos") == 0)
    join_cond = (
        candidate_join_condition(threshold)
        & is_new_pair
        & (col("b.place") < col("a.place"))
    )
    overlap = size(array_intersect("words", "earlier_words")).cast("long")
    size_sum = size("words").cast("long") + size("earlier_words")

    matches, already_sampled = [], lit(False)
    for stride in strides:
        # Only include buckets large enough to contribute a sampled line at this stride.
        is_eligible = col("crowd") >= stride
        is_sampled = is_eligible & (xxhash64("line") % stride == 0)
        eligible = entries.filter(is_eligible)
        unmatched = (
            eligible.join(union_by_name(matches), "line", "anti")
            if matches
            else eligible
        )
        pairs = (
            unmatched.alias("a")
            .join(entries.filter(is_sampled & ~already_sampled).alias("b"), join_cond)
            .select("a.line", "a.place", col("b.line").alias("earlier"))
            .distinct()
        )
        joined = pairs.join(word_sets, "line").join(
            word_sets.toDF("earlier", "earlier_words"), "earlier"
        )
        verified = joined.filter(is_similar(overlap, size_sum, threshold))
        matches.append(
            store(verified.select("line", "place").distinct(), "line-matches")
        )
        already_sampled = is_sampled
    return union_by_name(matches)


def _kept_line_numbers(unique_lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the numbers of the non-blank lines to keep (`kept`) for each document `key`."""
    # Use one bit per line, in 64-bit blocks. Duplicates appear twice, so XOR clears their bits.
    lines = union_by_name(
        [unique_lines.select("place.*"), duplicates.select("place.*")]
    ).repartition("key")
    bit = call_function("shiftleft", lit(1).cast("long"), col("number"))
    start = (col("number") - col("number") % 64).alias("start")
    blocks = lines.groupBy("key", start).agg(bit_xor(bit).alias("bits"))
    offsets = sequence(lit(0), length(F.bin("bits")) - 1)
    set_offsets = F.filter(offsets, lambda offset: getbit("bits", offset) == 1)
    line_numbers = transform(set_offsets, lambda offset: col("start") + offset)
    return blocks.groupBy("key").agg(flatten(collect_list(line_numbers)).alias("kept"))


def _rebuild_texts(docs: DataFrame, line_numbers: DataFrame) -> DataFrame:
    """Rebuild each text from its `kept` line numbers and its blank lines."""
    kept_indices = coalesce("kept", array())
    other_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), kept_indices
    )
    blank_indices = F.filter(other_indices, lambda n: ~get("lines", n).rlike(r"\S"))
    joined = (
        wrap_documents(docs)
        .join(line_numbers, "key", "left")
        .withColumn("lines", split("doc.text", "\n"))
        .withColumn("staying", sort_array(concat(blank_indices, kept_indices)))
    )
    results = {
        "text": array_join(transform("staying", lambda n: get("lines", n)), "\n"),
        "n_lines": zeroifnull(array_size("lines")).cast("long"),
        "n_removed": zeroifnull(array_size("lines") - array_size("staying")).cast(
            "long"
        ),
    }
    return unwrap_documents(joined, results)
