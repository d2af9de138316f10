"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from footfall.llm.line_filters import build_prefix_entries
from footfall.llm.line_tokens import hash_lines, compute_frequency_bins, tokenize_lines
from footfall.llm.lines import drop_near_duplicate_lines
from footfall.session import settings_for_now
from tests.llm import corpus
from tests.support import assert_same_rows, get_executed_plan


def brute_force(rows, percent):
    seen_word_sets = []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            words = set(corpus.words_of(line.lower()))
            if not any(
                words and 100 * len(words & s) >= percent * len(words | s)
                for s in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("percent", "counter_bits", "crowded"),
    [(80, 12, 100_000), (50, 2, 100_000), (70, 12, 60)],
)
def test_near_duplicate_removal_matches_brute_force(
    spark, percent, counter_bits, crowded
):
    # With only four counters the word ordering is arbitrary, which must not affect the result.
    join_buffer_conf = {
        "spark.sql.sortMergeJoinExec.buffer.in.memory.threshold": str(crowded)
    }
    rng = random.Random(percent)
    base_lines = [
        corpus.random_text(rng, num_words) for num_words in (5, 9, 20, 20, 60, 400)
    ]
    lines = [
        corpus.apply_random_edits(rng, base_line, rng.randrange(5))
        for base_line in base_lines * 25
    ]
    lines += [
        corpus.apply_random_edits(rng, base_lines[2], rng.randrange(8))
        for _ in range(400)
    ]
    lines += [
        corpus.apply_random_edits(rng, base_lines[5], rng.randrange(120))
        for _ in range(30)
    ]
    lines += [
        corpus.random_text(rng, rng.randrange(12), vocabulary=14) for _ in range(300)
    ]
    lines += ["", " \t", "Über\tALLES\r", "alles über über"] * 2
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]
    with settings_for_now(
        spark, {**join_buffer_conf, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        deduped_df = drop_near_duplicate_lines(
            corpus.documents(spark, rows), percent / 100, counter_bits
        )
    assert_same_rows(deduped_df, brute_force(rows, percent))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([*"aAü \t\n\0", "b" * 7, "c" * 17])).map("".join))
)
def test_tokens_map_one_to_one_to_words(spark, texts):
    docs_df = corpus.documents(spark, list(enumerate(texts)))
    lines = sorted(
        tokenize_lines(docs_df, spark.sql("SELECT array(0Y, 1Y)"), 1).collect()
    )
    split_docs = [
        list(enumerate(map(corpus.words_of, text.lower().split("\n"))))
        for text in texts
    ]
    nonblank_lines = [
        (line_number, words)
        for doc in split_docs
        for line_number, words in doc
        if words
    ]
    assert [line.place.number for line in lines] == [
        line_number for line_number, _ in nonblank_lines
    ]
    all_words = [word for _, words in nonblank_lines for word in words]
    tokens = [token for line in lines for token in line.tokens]
    pairs = set(zip(all_words, tokens, strict=True))
    assert len(pairs) == len(set(all_words)) == len(set(tokens))


def test_tokens_are_ordered_by_word_frequency_across_partitions(spark):
    rows = [
        (doc_id, "Common" + " middling" * (doc_id % 8 == 0)) for doc_id in range(40)
    ]
    frequency_bins_df = compute_frequency_bins(
        corpus.documents(spark, [*rows, (40, "rare")]).repartition(5)
    )
    line = tokenize_lines(
        corpus.documents(spark, [(1, "common rare middling")]), frequency_bins_df
    ).first()
    assert sorted(range(3), key=line.tokens.__getitem__) == [1, 2, 0]
    assert [token >> 56 for token in line.tokens] == [31, 0, 13]


def test_plans_contain_no_python_operators(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    docs_df = corpus.documents(spark, [(1, "a b c d"), (2, "a b c d e\nf")])
    deduped_df = drop_near_duplicate_lines(docs_df, counter_bits=4)
    assert plans
    assert not re.search(
        "Python|InArrow|InPandas", " ".join([*plans, get_executed_plan(deduped_df)])
    )
    assert_same_rows(deduped_df, [(1, "a b c d", 1, 0), (2, "f", 2, 1)])


def test_counting_and_tokenization_reuse_cached_lines(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    docs_df = corpus.documents(spark, [(1, "a b c d"), (2, "a b c d e\nf")])
    drop_near_duplicate_lines(docs_df, counter_bits=4)
    assert [n for n, plan in enumerate(plans) if "InMemoryRelation" in plan] == [0, 1]
    assert not hash_lines(docs_df).storageLevel.useDisk


def test_prefix_buckets_pair_only_lines_of_similar_size(spark):
    rows = [(size, size, 0, 0, [7]) for size in (10, 15, 17, 40, 400)]
    schema = "line long, size long, bits long, odd_bits long, prefix array<int>"
    entries = build_prefix_entries(
        spark.createDataFrame(rows, schema), Fraction(4, 5)
    ).collect()
    candidate_pairs = {
        (a.line, b.line) for a in entries for b in entries if a.bucket == b.bucket
    }
    assert {(a, b) for a, b in candidate_pairs if a < b} == {(10, 15), (15, 17)}


@pytest.mark.parametrize("percent", [80, 20])
def test_detects_pairs_at_similarity_threshold_for_every_size(spark, percent):
    rows = []
    for size in range(2, 140):
        min_overlap = -(-size * percent // 100)
        for overlap in (min_overlap, min_overlap - 1):
            words = [f"w{size}-{overlap}-{n}" for n in range(size)]
            pair = [" ".join(words), " ".join(words[:overlap])]
            rows.append((len(rows), "\n".join(pair if size % 2 else pair[::-1])))
    deduped_df = drop_near_duplicate_lines(
        corpus.documents(spark, rows), percent / 100, counter_bits=18
    )
    assert_same_rows(deduped_df, brute_force(rows, percent))


def test_lowercases_each_character_independently(spark):
    rows = [(1, "οδοσ\nistanbul\na b c"), (2, "ΟΔΟΣ\nİSTANBUL\nA\x0bB\x0cC\nοδος")]
    deduped_df = drop_near_duplicate_lines(
        corpus.documents(spark, rows), counter_bits=4
    )
    assert_same_rows(deduped_df, [(*rows[0], 3, 0), (2, "οδος", 4, 3)])


def test_treats_invalid_utf8_as_replacement_characters(spark):
    # The invalid UTF-8 is intentional test data.
    rows = [(1, b"caf\xff au lait"), (2, "CAF\ufffd au lait".encode())]
    docs_df = spark.createDataFrame(rows, "doc_id long, data binary")
    deduped_df = drop_near_duplicate_lines(
        docs_df.selectExpr("doc_id", "string(data) AS text"), counter_bits=4
    )
    assert_same_rows(deduped_df.select("doc_id", "n_removed"), [(1, 0), (2, 1)])


def test_handles_edge_case_rows_and_chained_matches(spark):
    chained_rows = [(1, "a b c d\nx"), (2, "a b c d e\n\nX"), (3, "b c d e")]
    chained_rows.append((4, "a text without any id at all"))
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, [*corpus.EDGE_CASE_ROWS, *chained_rows])
    )
    deduped_df = drop_near_duplicate_lines(docs_df, counter_bits=8)
    assert corpus.conflicting_columns_are_intact(deduped_df)
    expected = [(900, None, 0, 0), (901, "", 1, 0), (902, " \t\n", 2, 0)]
    expected += [
        (None, "", 1, 1),
        (None, None, 0, 0),
        (1, "a b c d\nx", 2, 0),
        (2, "", 3, 2),
    ]
    expected += [
        (3, "", 1, 1),
        *[(*row, 1, 0) for row in [chained_rows[3], *corpus.EDGE_CASE_ROWS[5:]]],
    ]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed"), expected
    )


def test_handles_long_lines_and_large_line_counts(spark):
    long_line = " ".join(f"w{n}" for n in range(60_000))
    multiline_text = "\n".join(f"line{n % 20_000}" for n in range(50_000))
    rows = [(1, long_line), (2, f"{long_line} more"), (3, multiline_text)]
    deduped_df = drop_near_duplicate_lines(
        corpus.documents(spark, rows), counter_bits=12
    ).drop("text")
    assert_same_rows(deduped_df, [(1, 1, 0), (2, 1, 1), (3, 50_000, 30_000)])


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_near_duplicate_lines(corpus.documents(spark, []), counter_bits=4).collect()
        == []
    )
