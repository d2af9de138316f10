"""Test data mixing against hand-computed targets and exact word counts of blocks and documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from footfall.llm.mixing import Mixer, permute_index
from footfall.session import create_literal_df
from tests.llm import corpus
from tests.support import assert_same_rows, to_tuples

MIXER = Mixer((5, 2, 1), block_words=8, shard_blocks=16)


def make_documents_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, text string, source string")


def numbered_words(doc_id, num_words):
    """Generate text in which each word encodes its document id and position."""
    return " ".join(f"{doc_id}:{n}" for n in range(num_words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["B"] * 3 + ["a"] * 25 + ["é"] * 80 + [None] * 40
    return [(n, numbered_words(n, rng.randrange(40)), s) for n, s in enumerate(sources)]


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return MIXER.mix(corpus.with_conflicting_columns(make_documents_df(spark, rows)))


def test_permutations_are_bijective_and_differ_by_key(spark):
    cases = [
        (count, key, n)
        for count in (1, 2, 7, 300)
        for key in "ab"
        for n in range(count)
    ]
    indices_df = create_literal_df(spark, cases, "count long, secret string, n long")
    permuted = to_tuples(
        indices_df.select(
            "count", "secret", permute_index(col("n"), col("count"), "secret")
        )
    )
    assert sorted(permuted) == cases
    assert sum(a[2] == b[2] for a, b in zip(permuted[-600:-300], permuted[-300:])) < 10
    assert sum(a == b for a, b in zip(permuted[-300:], cases[-300:])) < 10


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Of 1,000 words, source a's share of 500 is capped at 30, then b's 388 is capped at 300.
    sizes = {"a": 10, "b": 100, "c": 400, None: 390, "unlisted": 100, "empty": 0}
    docs_df = make_documents_df(
        spark, [(n, numbered_words(n, sizes[s]), s) for n, s in enumerate(sizes)]
    )
    usage_df = Mixer({"a": 5, "b": 2, "c": 1, None: 2, "empty": 9}).mix(docs_df).usage()
    expected = [
        (30.0, 30),
        (300.0, 300),
        (670 / 3, 223),
        (1340 / 3, 447),
        (0.0, 0),
        (0.0, 0),
    ]
    assert_same_rows(
        usage_df.orderBy("doc_id").select("target", "taken"), expected, ordered=True
    )


def test_sources_meet_targets_with_minimal_repetition(mixture, rows):
    usage_rows = mixture.usage().collect()
    sampled_counts = Counter()
    for row in usage_rows:
        sampled_counts[row.source] += row.taken
        full_epochs = row.target // row.source_size
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size
    targets = {row.source: row.target for row in usage_rows}
    assert len(usage_rows) == len(rows) and sampled_counts == pytest.approx(
        targets, abs=0.5
    )
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in usage_rows))
    assert [targets["a"], targets[None]] == pytest.approx(
        [2 * targets["é"], 5 * targets["é"]]
    )


def test_word_counts_match_across_blocks_documents_and_usage(mixture):
    blocks = mixture.blocks().orderBy("shard", "slot").collect()
    docs_df = mixture.documents()
    assert [(row.shard, row.slot) for row in blocks] == [
        divmod(n, 16) for n in range(len(blocks))
    ]
    assert all(len(" ".join(row.passages).split()) == row.length <= 8 for row in blocks)
    assert sum(row.length < 8 for row in blocks) <= len(
        {(row.source, row.epoch) for row in blocks}
    )
    assert len({row.source for row in blocks if row.shard == 0}) > 1
    epochs = [
        row.epoch
        for row in sorted(blocks, key=lambda r: (r.shard, r.epoch))
        if not row.source
    ]
    assert epochs == sorted(epochs)

    word_counts = Counter(
        word for row in blocks for word in " ".join(row.passages).split()
    )
    assert word_counts == Counter(
        word for row in docs_df.collect() for word in row.text.split()
    )
    counts_by_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert counts_by_doc == Counter(
        {row.doc_id: row.taken for row in mixture.usage().collect()}
    )
    assert corpus.conflicting_columns_are_intact(
        docs_df
    ) and not corpus.has_python_operator(docs_df)


def test_mixture_is_independent_of_row_order_and_partitioning(spark, mixture, rows):
    reordered_mixture = MIXER.mix(make_documents_df(spark, rows[::-1]).repartition(3))
    assert_same_rows(reordered_mixture.blocks(), mixture.blocks())


def test_single_source_with_edge_case_rows_is_fully_sampled_and_unchanged(spark):
    rows = [
        *corpus.EDGE_CASE_ROWS,
        (1, f"\n {corpus.random_text(random.Random(2), 200_000)}\t"),
    ]
    result = Mixer([1]).mix(make_documents_df(spark, [(*row, None) for row in rows]))
    expected_usage = [
        (doc_id, *[len(corpus.words_of(text))] * 2) for doc_id, text in rows
    ]
    assert_same_rows(result.usage().select("doc_id", "size", "taken"), expected_usage)
    assert_same_rows(
        result.documents().drop("source"), [r for r in rows if corpus.words_of(r[1])]
    )


def test_empty_input_returns_empty_mixture(spark):
    result = MIXER.mix(make_documents_df(spark, []))
    assert (
        result.usage().collect()
        == result.blocks().collect()
        == result.documents().collect()
        == []
    )
