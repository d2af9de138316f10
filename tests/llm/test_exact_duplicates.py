"""Test block-based exact deduplication against grouping by the full text."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from footfall.llm import exact_duplicates
from footfall.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from tests.llm import corpus
from tests.support import assert_same_rows


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[corpus.ascii_lower(text)].append(doc_id)
    for doc_id, text in rows:
        group = ids_by_text[corpus.ascii_lower(text)]
        keep_id = max((member for member in group if member is not None), default=None)
        yield doc_id, text, keep_id, len(group), doc_id == keep_id


@pytest.mark.parametrize("shelves", [1 << 24, 2])
def test_small_blocks_group_only_equal_texts_across_multiple_levels(
    spark, monkeypatch, shelves
):
    # With two hash buckets nearly all hashes collide, which must not affect the result.
    monkeypatch.setattr(exact_duplicates, "_SHELVES", shelves)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aAb", k=rng.randrange(9))) for _ in range(300)]
    texts += ["a" * n for n in range(40)] + [
        "É" * 9,
        "é" * 9,
        "ab" * 20,
        "AB" * 20,
        "ab" * 19 + "ba",
    ]
    rows = [*enumerate(texts), *corpus.EDGE_CASE_ROWS]
    marked_df = mark_exact_duplicates(corpus.documents(spark, rows), block_bytes=3)
    assert_same_rows(marked_df, brute_force(rows))


def test_long_texts_differing_by_one_byte_are_not_duplicates(spark):
    text = corpus.random_text(random.Random(2), 300_000)
    rows = [
        (1, text),
        (2, text.upper()),
        (3, text + " "),
        (4, f"{text[:900_000]}#{text[900_001:]}"),
    ]
    marked_df = mark_exact_duplicates(
        corpus.documents(spark, rows), block_bytes=1 << 17
    ).drop("text")
    assert_same_rows(
        marked_df, [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True)]
    )


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [*corpus.EDGE_CASE_ROWS, (7, "Tie"), (7, "tie")]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    deduped_df = drop_exact_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and corpus.conflicting_columns_are_intact(deduped_df)
    )
    assert_same_rows(
        deduped_df.select("doc_id"), zip([None, 7, 901, 902, 903, 904, 904])
    )


def test_supports_case_sensitive_matching_and_overwrites_output_columns(spark):
    docs_df = corpus.documents(spark, [(1, "a"), (2, "A")]).selectExpr(
        "*", "'old' AS kept"
    )
    marked_df = mark_exact_duplicates(docs_df, fold_case=False)
    assert marked_df.columns == ["doc_id", "text", "kept", "keep_id", "group_size"]
    assert_same_rows(marked_df, [(1, "a", True, 1, 1), (2, "A", True, 2, 1)])


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(corpus.documents(spark, [])).collect() == []
