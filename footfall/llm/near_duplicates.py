"""Near-duplicate detection: min-max hashing generates candidates and full shingle sets verify them.

Only the connected components of the similarity graph are needed, so buckets are never expanded
into all pairs:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each bucket member is compared with the bucket's smallest node, its *hub*. This resolves a bucket
   of duplicates of any size with one comparison per member.
3. Buckets whose non-hub members still span multiple components are resolved exactly, in tiles of
   bounded size (`set_tiles`).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    monotonically_increasing_id,
    size,
)

from footfall.llm.documents import (
    document_key,
    filter_kept_documents,
    join_decisions,
    deduplicate_by_key,
)
from footfall.llm.jaccard import exact_threshold, is_similar
from footfall.llm.minmax import MinMaxHasher
from footfall.llm.set_tiles import links_between_components
from footfall.llm.tasks import map_texts
from footfall.llm.words import shingle_sets
from footfall.operators.components import connected_components
from footfall.operators.joins import SaltedRows, join_on
from footfall.operators.ranking import top_per_group
from footfall.session import materialize, store


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose word shingle sets have a Jaccard similarity of at least `similarity`.

    Words are compared after ASCII lowercasing. A text with fewer than `shingle_words` words forms
    one shingle. Texts that are null or have no words never match. Every match is verified; a pair
    exactly at the threshold is missed with probability `miss_rate`, and more similar pairs far less
    often. Increasing `band_rows` requires more bands but yields fewer false positive candidates.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    band_rows: int = 8

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the `n_shingles`, `component_id` and `kept` columns.

        `component_id` is the smallest `doc_id` in the connected component, or null if all are null.
        That document is kept. Duplicate rows get the same result; rows that share only an id are
        evaluated separately by their text. Empty input produces empty output.
        """
        return join_decisions(docs, self._verdicts(docs))

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one unchanged row per component, the one that `mark` flags as kept."""
        return filter_kept_documents(docs, self._verdicts(docs))

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        threshold = exact_threshold(self.similarity)
        sketches = store(self._sketches(docs), "sketches")
        unique_sketches = top_per_group(
            sketches.filter("n_shingles > 0"), ["digest"], ["node"], 1
        )
        members = store(_shared_buckets(unique_sketches), "buckets")
        sets = store(self._full_sets(docs, sketches, members), "shingles")

        hub_components = connected_components(_links_to_hubs(members, sets, threshold))
        unresolved = _unresolved_buckets(members, hub_components).join(sets, "node")
        merged = connected_components(links_between_components(unresolved, threshold))

        nodes = sketches.groupBy("digest").agg(F.min("node").alias("group"))
        groups = _relabel_nodes(
            _relabel_nodes(nodes, "group", hub_components), "group", merged
        )
        assigned = SaltedRows(
            sketches.select("key", "n_shingles", "digest"), ["digest"]
        ).join(groups)
        assigned = store(
            assigned.select("key", "n_shingles", "group").distinct(), "groups"
        )
        min_keys = (
            assigned.filter("n_shingles > 0")
            .groupBy("group")
            .agg(F.min("key").alias("keeper"))
        )
        canonical_key = coalesce("keeper", "key")
        return (
            SaltedRows(assigned, ["group"])
            .join(min_keys, "left")
            .select(
                "key",
                "n_shingles",
                canonical_key["doc_id"].alias("component_id"),
                (canonical_key == col("key")).alias("kept"),
            )
        )

    def _sketches(self, docs: DataFrame) -> DataFrame:
        """Compute each row's `key`, `node` id, and shingle set size, digest and LSH buckets."""
        hasher = MinMaxHasher.for_similarity(
            self.similarity, self.miss_rate, self.band_rows
        )

        def sketch(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, self.shingle_words)
            fields = {
                "n_shingles": pa.array([len(shingles) for shingles in sets]),
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in sets]
                ),
                "buckets": pa.array(list(hasher.buckets(sets))),
            }
            return pa.StructArray.from_arrays(fields.values(), fields.keys())

        sketches = map_texts(
            "text", sketch, "n_shingles long, digest binary, buckets array<long>"
        )
        return docs.select(document_key(), sketches.alias("sketch")).select(
            "key", monotonically_increasing_id().alias("node"), "sketch.*"
        )

    def _full_sets(
        self, docs: DataFrame, sketches: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Recompute `shingles` from the text of each node that shares a bucket."""

        def shingle(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, self.shingle_words)
            return pa.array(
                [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
            )

        candidates = (
            members.select("node")
            .distinct()
            .join(sketches.select("node", "key"), "node")
        )
        texts = deduplicate_by_key(docs.select(document_key(), "text")).join(
            candidates, "key"
        )
        return texts.select(
            "node", map_texts("text", shingle, "array<long>").alias("shingles")
        )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the `bucket`, `node` and `hub` for each member of a bucket with multiple nodes."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    stats = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("nodes")
    )
    return join_on(entries, stats.filter("nodes > 1").drop("nodes"), ["bucket"])


def _links_to_hubs(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs = members.filter("node != hub").select("node", "hub").distinct()
    candidates = join_on(
        pairs.join(sets, "node"), sets.toDF("hub", "hub_shingles"), ["hub"]
    )
    overlap = size(array_intersect("shingles", "hub_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("hub_shingles")
    return candidates.filter(is_similar(overlap, total_size, threshold)).select(
        "node", "hub"
    )


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their component ids."""
    labelled = join_on(df, components.toDF(column, "label"), [column], "left")
    return labelled.withColumn(column, coalesce("label", column)).drop("label")


def _unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return each `node` and `component` in buckets where an edge could still merge components.

    Buckets with connected hubs are grouped into one `area`, so a cluster of similar documents is
    processed once rather than once per band.
    """
    non_hubs = members.filter("node != hub").withColumn("component", col("node"))
    non_hubs = materialize(_relabel_nodes(non_hubs, "component", components))
    is_mixed = F.min("component") != F.max("component")
    buckets = non_hubs.groupBy("bucket", col("hub").alias("area")).agg(
        is_mixed.alias("is_mixed")
    )
    areas = _relabel_nodes(buckets.filter("is_mixed"), "area", components)
    return (
        join_on(non_hubs, areas, ["bucket"])
        .select("area", "node", "component")
        .distinct()
    )
