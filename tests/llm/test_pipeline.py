"""Test each corpus pipeline stage on synthetic documents with injected duplicates and edge cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, get, lit

import corpus_pipeline
from footfall.session import create_literal_df, store
from footfall.sources.dataset import read_table
from tests.llm import corpus
from tests.llm.test_quality import labelled_texts

LABELLED_DOCS = list(labelled_texts(200, seed=1))
ORIGINAL_TEXT = corpus.random_text(random.Random(5), 300)
INJECTED_DOCS = [
    (500, ORIGINAL_TEXT),
    (501, ORIGINAL_TEXT.replace("w", "W", 1)),
    (502, f"{ORIGINAL_TEXT} w1 w2"),
    (503, corpus.random_text(random.Random(6), 100_000)),
]


@pytest.fixture(scope="module")
def data_set(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = corpus.documents(
        spark,
        [row[:2] for row in [*LABELLED_DOCS, *INJECTED_DOCS, *corpus.EDGE_CASE_ROWS]],
    )
    source = get(lit(["books", "web"]), (col("doc_id") % 3).cast("int"))
    extra_columns = {
        "lang": lit(None).cast("string"),
        "source": source,
        "n_chars": lit(None).cast("long"),
    }
    corpus.with_conflicting_columns(docs_df.withColumns(extra_columns)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = create_literal_df(
        spark, [(row[0], row[2]) for row in LABELLED_DOCS], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def ids(docs_df):
    return {
        doc_id
        for (doc_id,) in docs_df.filter("doc_id < 900").select("doc_id").collect()
    }


def words(docs_df):
    return sum(
        len(corpus.words_of(text)) for (text,) in docs_df.select("text").collect()
    )


def test_each_stage_processes_previous_stage_output(spark, data_set):
    results = [read_table(spark, data_set, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], data_set), name))
    raw_df, filtered_df, deduped_df, near_deduped_df, mixed_df, tokens_df = results

    for docs_df in results[1:-1]:
        assert (
            docs_df.dtypes == raw_df.dtypes
            and corpus.conflicting_columns_are_intact(docs_df)
        )
    assert ids(filtered_df) == {row[0] for row in LABELLED_DOCS if row[2]} | {
        500,
        501,
        502,
        503,
    }
    assert (
        ids(filtered_df) - ids(deduped_df),
        ids(deduped_df) - ids(near_deduped_df),
    ) == ({500}, {502})
    assert words(mixed_df) == pytest.approx(words(near_deduped_df), abs=2)
    assert mixed_df.filter("doc_id = 501").count() == 3
    assert mixed_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    valid_df = tokens_df.filter(
        "decodes_to_text AND length(token_ids) = 4 * n_tokens AND n_tokens > 0"
    )
    assert valid_df.count() == mixed_df.count()


def test_empty_dataset_produces_no_tokens(spark, data_set, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, data_set, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
