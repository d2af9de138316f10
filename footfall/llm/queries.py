"""Predefined queries that run the operators on a dataset's text tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from footfall.llm import web
from footfall.llm.bpe import Tokenizer
from footfall.llm.chat import ChatTemplate
from footfall.llm.exact_duplicates import ascii_lower, mark_exact_duplicates
from footfall.llm.language import LanguageModel
from footfall.llm.lines import drop_near_duplicate_lines
from footfall.llm.mixing import Mixer
from footfall.llm.near_duplicates import NearDuplicateDetector
from footfall.llm.neighbours import NeighbourSearch
from footfall.llm.quality import KEEP_THRESHOLD, QualityClassifier
from footfall.llm.reply_trees import turns_to_messages
from footfall.llm.warc import read_warc, write_warc
from footfall.operators.joins import union_by_name
from footfall.session import new_scratch_path
from footfall.sources.dataset import read_table, read_unparsed

# Mixing weights, cycled over the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def is_held_out() -> Column:
    """Return true for the 20% of ids held out from all training. Null ids return false."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fitted_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the dataset's documents and labels, excluding held-out ids."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    docs = read_table(spark, data_dir, "documents")
    return QualityClassifier.fit(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read the records back. `error` is null for valid records."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using a similarity threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return NearDuplicateDetector(similarity=0.85).mark(docs).drop("text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighbourSearch(k=5).search(vectors, vectors.filter(col("vec_id") % 50 == 0))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page (`page_id`) and document (`doc_id`).

    The text model is trained on documents that are not held out. Pages also use their markup and
    URL as signals; documents use their source in place of the host.
    """
    docs = read_table(spark, data_dir, "documents")
    html = col("html")
    doc_inputs = docs.select(
        "doc_id", is_held_out().alias("held_out"), "text", col("source").alias("url")
    )
    page_inputs = read_table(spark, data_dir, "pages").select(
        "page_id",
        "url",
        web.visible_text(html).alias("text"),
        web.declared_language(html).alias("declared"),
    )
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    passthrough_cols = ["doc_id", "page_id", "held_out", "declared"]
    return model.identify(union_by_name([doc_inputs, page_inputs]), passthrough_cols)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the digest of its normalised text."""
    digest = sha2(ascii_lower("text"), 256).alias("text_sha256")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", digest)
    marked = mark_exact_duplicates(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    round_trip = Tokenizer.from_file().round_trip("text").alias("trip")
    return (
        read_unparsed(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            expr("length(trip.packed_ids) div 4").alias("n_tokens"),
            sha2("trip.packed_ids", 256).alias("ids_sha256"),
            sha2("trip.decoded", 256).alias("decoded_sha256"),
        )
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that share 80% of their words with an earlier line."""
    return drop_near_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    score = fitted_quality_classifier(spark, data_dir).score("text").alias("score")
    docs = read_unparsed(spark, data_dir, "documents")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= KEEP_THRESHOLD).cast("int"))


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mixture the same size as the corpus."""
    return Mixer(SOURCE_WEIGHTS).mix(read_table(spark, data_dir, "documents")).usage()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations; return sizes and digests of the turns and loss spans."""
    template = ChatTemplate()
    formatted = col("formatted")
    parsed = template.format_trees(turns_to_messages(turns)).select(
        "root_id.conv_id",
        formatted,
        template.parse(formatted).alias("turns"),
        template.trained_text(formatted, col("loss_spans")).alias("trained"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
