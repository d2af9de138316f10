"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenise raw documents.

Each stage is checkpointed to Parquet and read back by the next, so losing an executor only
recomputes part of one stage. Run it as `spark-submit corpus_pipeline.py DATA_SET OUTPUT`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, length, lit

from footfall.llm.bpe import Tokenizer
from footfall.llm.exact_duplicates import drop_exact_duplicates
from footfall.llm.mixing import Mixer
from footfall.llm.near_duplicates import NearDuplicateDetector
from footfall.llm.queries import SOURCE_WEIGHTS, fitted_quality_classifier
from footfall.session import build_session, store
from footfall.sources.dataset import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scored below 0.3 by a quality classifier trained on the dataset's labels.

    Null text is scored as an empty string. Remaining rows are unchanged, including duplicates.
    """
    return fitted_quality_classifier(spark, sf_dir).keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text (ASCII case-insensitive, null as empty), keeping the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep the smallest id per cluster.

    Texts with no words never match other texts. Duplicate rows are collapsed to one.
    """
    return NearDuplicateDetector().drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, preserving the total word count.

    A document appears once per time it is sampled, truncated to the sampled words. Null counts as
    its own source, and texts with no words are never sampled. `n_chars` is recomputed.
    """
    mixed_df = Mixer(SOURCE_WEIGHTS).mix(docs).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as `token_ids` (little-endian 32-bit integers) and flag whether it round-trips.

    Null text produces no tokens. Duplicate rows are each encoded.
    """
    round_trip = Tokenizer.from_file().round_trip("text").alias("trip")
    return docs.select("doc_id", "lang", "source", "text", round_trip).select(
        "doc_id",
        "lang",
        "source",
        expr("length(trip.packed_ids) div 4").alias("n_tokens"),
        col("trip.packed_ids").alias("token_ids"),
        (col("trip.decoded") == coalesce("text", lit(""))).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn documents into training tokens.")
    parser.add_argument(
        "data_set", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    given = parser.parse_args()
    run(build_session("corpus-pipeline"), given.data_set).write.parquet(given.output)
