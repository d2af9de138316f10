"""Test near-duplicate detection against a brute-force baseline, and min-max hash statistics."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import set_tiles
from footfall.llm.minmax import MinMaxHasher
from footfall.llm.near_duplicates import NearDuplicateDetector
from footfall.llm.words import shingle_sets
from tests.llm import corpus
from tests.support import assert_same_rows


def shingles(text):
    words = corpus.words_of(corpus.ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows, percent):
    sets = [shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(labels, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), doc_shingles, label in zip(rows, sets, labels):
        ids = [
            row[0]
            for row, other in zip(rows, labels)
            if other == label and row[0] is not None
        ]
        yield doc_id, len(doc_shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


@given(st.lists(st.none() | st.text("aAbÉé \t\n\x0b\xa0\x1c"), min_size=1))
def test_hashed_shingle_overlap_matches_word_tuple_overlap(texts):
    hashed = [
        set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts, pa.string()), 5)
    ]
    unhashed = list(map(shingles, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(0)
    hasher = MinMaxHasher(bands=8, band_rows=8)
    estimates = []
    for _ in range(1500):
        union = rng.integers(0, 2**63, 4).astype(np.uint64)
        signature_a, signature_b = hasher.signatures([union[:3], union[1:]])
        estimates.append(np.mean(signature_a == signature_b))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * (0.5 * 0.5 / 64)


@pytest.mark.parametrize(("percent", "block_sets"), [(85, 512), (80, 8)])
def test_groups_match_brute_force(spark, monkeypatch, percent, block_sets):
    # Small blocks split the large group into many tiles and trigger the search for isolated sets.
    monkeypatch.setattr(set_tiles, "BLOCK_SETS", block_sets)
    rng = random.Random(percent)
    base_text = corpus.random_text(rng, 150)
    shared_prefix = corpus.random_text(rng, 80)
    texts = [
        corpus.apply_random_edits(rng, base_text, rng.randrange(1, 9))
        for _ in range(150)
    ]
    texts += [corpus.apply_random_edits(rng, text, 1) for text in texts[:60]]
    texts += [
        f"{shared_prefix} {corpus.random_text(rng, rng.randrange(30))}"
        for _ in range(50)
    ]
    texts.append(corpus.random_text(rng, 100))
    for _ in range(12):
        texts.append(corpus.apply_random_edits(rng, texts[-1], 1))
    texts += ["Two Words", "two\twords", "words two", "ÉTÉ", "été"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *corpus.EDGE_CASE_ROWS]
    marked_df = NearDuplicateDetector(percent / 100).mark(corpus.documents(spark, rows))
    assert_same_rows(marked_df.drop("text"), brute_force(rows, percent))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(24)]
    long_text = corpus.random_text(random.Random(3), 200_000)
    diverging_text = (
        f"{long_text[:600_000]} {corpus.random_text(random.Random(4), 100_000)}"
    )
    rows = [(1, " ".join(words)), (2, " ".join(words[:21])), (3, " ".join(words[4:]))]
    rows += [
        (4, long_text),
        (5, f"one more {long_text}"),
        (6, diverging_text),
        *corpus.EDGE_CASE_ROWS[5:],
    ]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    deduped_df = NearDuplicateDetector(0.85).drop(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and corpus.conflicting_columns_are_intact(deduped_df)
    )
    assert_same_rows(
        deduped_df.select("doc_id"), [(1,), (3,), (4,), (6,), (903,), (904,), (904,)]
    )


def test_empty_input_and_empty_texts_have_no_duplicates(spark):
    assert NearDuplicateDetector().mark(corpus.documents(spark, [])).collect() == []
    marked_df = (
        NearDuplicateDetector()
        .mark(corpus.documents(spark, [(1, None), (2, "")]))
        .drop("text")
    )
    assert_same_rows(marked_df, [(1, 0, 1, True), (2, 0, 2, True)])
