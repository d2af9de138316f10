"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer id
(the `name` column). Adjacent ids are paired and assigned new ids in the same way, level by level,
until each text has a single id. Two texts get the same final id if and only if their bytes are
equal: hashes are only used to partition the blocks. The text is shuffled once, and each level
halves the row count.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    isnull,
    lit,
    max_by,
    pmod,
    posexplode_outer,
    row_number,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from footfall.llm.documents import document_key, filter_kept_documents, join_decisions
from footfall.llm.tasks import as_bytes, map_texts
from footfall.operators.joins import SaltedRows, union_by_name
from footfall.session import materialize, materialize_with_metrics, store

BLOCK_BYTES = 1024

# Content that reaches the minimum count in the sample is a hot key and gets its id separately, so
# its copies do not skew a single task. The choice of hot keys does not affect the result.
_SAMPLE_ROWS = 10_000
_HOT_KEY_MIN_COUNT = 4
_MAX_HOT_KEYS = 2_500

_RANK_BITS = 39
_SHELVES = 1 << 24


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Null becomes an empty string."""
    return map_texts(text, pc.ascii_lower, "string")


def mark_exact_duplicates(
    docs: DataFrame, fold_case: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every row, replacing columns with those names.

    Texts are compared bytewise, ignoring ASCII case if `fold_case` is set; null is treated as
    empty. Each duplicate group keeps its largest `doc_id`, or a null id if it has no other.
    Duplicate rows count towards `group_size` and get the same decision. Empty input returns an
    empty DataFrame.
    """
    return join_decisions(docs, _verdicts(docs, fold_case, block_bytes))


def drop_exact_duplicates(
    docs: DataFrame, fold_case: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one unchanged row for each document that `mark_exact_duplicates` marks as `kept`."""
    return filter_kept_documents(docs, _verdicts(docs, fold_case, block_bytes))


def _verdicts(docs: DataFrame, fold_case: bool, block_bytes: int) -> DataFrame:
    text_ids = materialize(assign_text_ids(docs, fold_case, block_bytes))
    groups = text_ids.groupBy("level", "name").agg(
        max_by("key", struct("key.doc_id", "key.text_hash")).alias("keeper"),
        F.sum("rows").alias("group_size"),
    )
    joined = SaltedRows(text_ids, ["level", "name"]).join(groups)
    is_kept = (col("key") == col("keeper")).alias("kept")
    return joined.select(
        "key", col("keeper.doc_id").alias("keep_id"), "group_size", is_kept
    )


def assign_text_ids(docs: DataFrame, fold_case: bool, block_bytes: int) -> DataFrame:
    """Return the text id (`level`, `name`) and row count (`rows`) for each document `key`."""
    split = partial(_split_into_blocks, fold_case=fold_case, block_bytes=block_bytes)
    ids = store(
        _assign_content_ids(split(docs), split(_sample(docs, docs.count()))),
        "block-names",
    )
    levels = [ids]
    num_pending = ids.filter("width > 1").count()
    while num_pending:
        pairs = materialize(_pair_adjacent_blocks(ids.filter("width > 1")))
        ids, metrics = materialize_with_metrics(
            _assign_content_ids(pairs, _sample(pairs, num_pending // 2)),
            open=count_if(col("width") > 1),
        )
        levels.append(ids)
        num_pending = metrics["open"]
    final_ids = [
        df.filter("width = 1").withColumn("level", lit(n))
        for n, df in enumerate(levels)
    ]
    return (
        union_by_name(final_ids)
        .groupBy("key", "level", "name")
        .agg(F.sum("rows").alias("rows"))
    )


def _sample(rows: DataFrame, row_count: int) -> DataFrame:
    return rows.sample(_SAMPLE_ROWS / max(row_count, _SAMPLE_ROWS), seed=0)


def _split_into_blocks(docs: DataFrame, fold_case: bool, block_bytes: int) -> DataFrame:
    """Return each block's `content`, `position` and text `width` (in blocks, at least one)."""

    def split_texts(texts: pa.Array) -> pa.Array:
        blocks = [
            [
                data[start : start + block_bytes]
                for start in range(0, len(data) or 1, block_bytes)
            ]
            for data in as_bytes(pc.ascii_lower(texts) if fold_case else texts)
        ]
        return pa.array(blocks, pa.list_(pa.binary()))

    return (
        docs.select(
            document_key(),
            map_texts("text", split_texts, "array<binary>").alias("blocks"),
        )
        .withColumns({"width": size("blocks"), "rows": lit(1).cast("long")})
        .select(
            "key",
            "width",
            "rows",
            posexplode_outer("blocks").alias("position", "content"),
        )
    )


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's `content`, padding an odd count with null."""
    is_left = col("position") % 2 == 0
    left, right = (F.max(when(side, col("name"))) for side in (is_left, ~is_left))
    return (
        block_ids.groupBy("key", "width", shiftright("position", 1).alias("pair"))
        .agg(
            struct(left.alias("left"), right.alias("right")).alias("content"),
            F.sum(when(is_left, col("rows"))).alias("rows"),
        )
        .withColumn("width", shiftright(col("width") + 1, 1))
        .withColumnRenamed("pair", "position")
    )


def _assign_content_ids(blocks: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace `content` with an id (`name`) that is unique to each distinct value.

    Values are hashed into buckets (`shelf`), and the id combines the bucket with the value's dense
    rank in it. Hot keys found in `sample` get negative ids from a small broadcast lookup table.
    """
    counts = (
        sample.groupBy("content").count().filter(col("count") >= _HOT_KEY_MIN_COUNT)
    )
    hot_key_id = -row_number().over(Window.orderBy("content"))
    hot_keys = counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS)
    hot_keys = materialize(hot_keys.select("content", hot_key_id.alias("listed_name")))

    is_rare = isnull("listed_name")
    bucket_hash = when(is_rare, xxhash64("content")).otherwise(
        xxhash64("key", "position")
    )
    bucketed = blocks.join(broadcast(hot_keys), "content", "left").withColumns(
        {
            "shelf": pmod(bucket_hash, lit(_SHELVES)),
            "content": when(is_rare, col("content")),
        }
    )
    rank = dense_rank().over(Window.partitionBy("shelf").orderBy("content"))
    content_id = coalesce("listed_name", shiftleft("shelf", _RANK_BITS) + rank)
    return bucketed.select("key", "width", "position", "rows", content_id.alias("name"))
