"""Test built-in queries on sample data against SQL, reference implementations or held-out labels."""

from __future__ import annotations

import hashlib
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, coalesce, col, when

from footfall.llm import queries
from footfall.llm.bpe import Tokenizer
from footfall.sources.dataset import read_table
from footfall.statements import statement
from tests.llm.test_bpe import build_reference_encoder
from tests.support import assert_same_rows, run_sql, to_tuples


@pytest.fixture(scope="module")
def corpus_dir(samples):
    return str(samples / "sf0.01")


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.texts_without_repeated_lines,
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_same_rows(
        query(spark, corpus_dir), run_sql(statement("llm", query.__name__), corpus_dir)
    )


def test_token_digests_match_reference_encoder(spark, corpus_dir):
    encode = build_reference_encoder(Tokenizer.from_file())
    expected = []
    for doc_id, text in to_tuples(
        run_sql("SELECT doc_id, text FROM documents", corpus_dir)
    ):
        token_ids = encode(text)
        payloads = (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        expected.append(
            (
                doc_id,
                len(token_ids),
                *[hashlib.sha256(data).hexdigest() for data in payloads],
            )
        )
    assert_same_rows(queries.token_round_trips(spark, corpus_dir), expected)


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, samples):
    data_dir = str(samples / "sf0.1")
    ids, vectors = map(
        np.array, zip(*to_tuples(run_sql("SELECT #1, #2 FROM embeddings", data_dir)))
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = ids[np.argsort(vectors[ids % 50 == 0] @ vectors.T)[:, -6:-1]]
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(ids[ids % 50 == 0], nearest)
        for vec_id in row
    }
    actual = set(
        to_tuples(
            queries.nearest_neighbours(spark, data_dir).select("query_id", "vec_id")
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_language_detection_accuracy_on_held_out_documents_and_pages(spark, corpus_dir):
    predictions_df = queries.corpus_languages(spark, corpus_dir)
    labels_df = read_table(spark, corpus_dir, "documents").select("doc_id", "lang")
    assert (
        predictions_df.count()
        == labels_df.count() + read_table(spark, corpus_dir, "pages").count()
    )
    held_out_df = predictions_df.filter("held_out OR page_id IS NOT NULL").join(
        labels_df, "doc_id", "left"
    )
    match_exprs = [
        col(name) == coalesce("lang", "declared")
        for name in ("language", "text_language")
    ]
    fused_accuracy, text_accuracy = held_out_df.agg(
        *[avg(expr.cast("int")) for expr in match_exprs]
    ).first()
    assert fused_accuracy >= text_accuracy >= 0.95


def test_quality_model_generalizes_without_label_leakage(spark, corpus_dir, tmp_path):
    scores_df = queries.quality_scores(spark, corpus_dir)
    labels_df = read_table(spark, corpus_dir, "labels")
    held_out = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.95

    flipped = when(queries.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores_df)


def test_source_mix_matches_target_weights(spark, corpus_dir):
    usage_df = queries.source_mix_usage(spark, corpus_dir)
    assert usage_df.filter("taken > 3 * size").isEmpty()
    sources_df = (
        usage_df.groupBy("source", "source_size", "target")
        .sum("size", "taken")
        .sort("source")
    )
    _, sizes, targets, summed_sizes, sampled_sizes = map(
        np.array, zip(*sources_df.collect())
    )
    weights = np.resize([5, 2, 1], len(sizes))
    assert targets == pytest.approx(
        np.minimum(3 * sizes, weights * max(targets / weights))
    )
    assert (sizes == summed_sizes).all() and targets.sum() == pytest.approx(sizes.sum())
    assert sampled_sizes == pytest.approx(targets, abs=0.5)
