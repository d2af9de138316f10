"""Select the best conversations from reply trees using pointer-doubling self-joins.

A tree of depth d takes log2(d) joins, each over one narrow row per message. No tree is ever
collected into a single task, and only the selected paths are fully expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from footfall.operators.joins import join_on
from footfall.operators.ranking import top_per_group
from footfall.session import materialize_with_metrics, store


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert `conv_id`, `turn`, `role` and `text` rows to messages linked to the previous turn.

    Rows are ordered by turn, role and text, nulls last. Duplicate rows are kept, and rows with a
    null `conv_id` form one conversation. Each `message_id` is a struct containing the `conv_id`.
    """
    window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ["turn", "role", "text"])
    )
    number = col("number")
    numbered = turns.select(
        "conv_id", "role", "text", row_number().over(window).alias("number")
    )
    return numbered.select(
        struct("conv_id", number).alias("message_id"),
        when(number > 1, struct("conv_id", (number - 1).alias("number"))).alias(
            "parent_id"
        ),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )


def best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the messages on each tree's top-ranked root-to-leaf paths.

    Expects `message_id`, `parent_id`, `role`, `text` and `score`. Paths are ranked by mean score,
    ignoring null and NaN, with unscored paths last; ties go to the longer path, then the smaller
    leaf id. A message with a null or unknown parent is a root. Duplicate ids keep the row with the
    highest score. Messages with a null id, or in or below a cycle, are excluded.

    Returns `root_id`, `rank`, `leaf_id`, `path_score`, zero-based `position`, `role` and `text`.
    """
    score = nanvl(col("score").cast("double"), lit(None)).alias("score")
    valid = messages.select("message_id", "parent_id", "role", "text", score)
    valid = valid.filter(isnotnull("message_id"))
    dedup_order = [desc_nulls_last("score"), "parent_id", "role", "text"]
    messages = store(
        top_per_group(valid, ["message_id"], dedup_order, 1).drop("rank"), "messages"
    )

    levels = _ancestor_levels(messages)
    parents = messages.select(col("parent_id").alias("message_id")).distinct()
    leaves = levels[-1].filter("above IS NULL").join(parents, "message_id", "anti")
    paths = leaves.select(
        col("top").alias("root_id"),
        col("message_id").alias("leaf_id"),
        try_divide("total", "scored").alias("path_score"),
        (col("depth") - 1).alias("position"),
        "message_id",
    )
    path_order = [desc_nulls_last("path_score"), desc("position"), "leaf_id"]
    path_nodes = top_per_group(paths, ["root_id"], path_order, per_tree)
    for level in reversed(levels[:-1]):
        path_nodes = _with_ancestors(path_nodes, level)
    return join_on(path_nodes, messages, ["message_id"]).select(
        "root_id", "rank", "leaf_id", "path_score", "position", "role", "text"
    )


def _ancestor_levels(messages: DataFrame) -> list[DataFrame]:
    """Build jump tables: level k aggregates up to 2 ** k messages ending at each message.

    Each span has its first message (`top`), its length (`depth`), the `total` score of its `scored`
    messages, and its parent (`above`), which is null once the span starts at a root.
    """
    parent_lookup = messages.selectExpr(
        "message_id AS parent_id", "message_id AS above"
    )
    # Roots use their own id as the join key to avoid skew on the null key.
    keyed_messages = messages.withColumns(
        {
            "is_root": isnull("parent_id"),
            "parent_id": coalesce("parent_id", "message_id"),
        }
    )
    spans = join_on(keyed_messages, parent_lookup, ["parent_id"], "left").select(
        "message_id",
        when(~col("is_root"), col("above")).alias("above"),
        col("message_id").alias("top"),
        lit(1).cast("long").alias("depth"),
        zeroifnull("score").alias("total"),
        isnotnull("score").cast("long").alias("scored"),
    )
    levels, prev_open_count = [], None
    while True:
        spans, metrics = materialize_with_metrics(spans, open=count("above"))
        levels.append(spans)
        # Each doubling resolves at least one more span in a tree; a stall means only cycles remain.
        if metrics["open"] in (0, prev_open_count):
            return levels
        prev_open_count = metrics["open"]
        spans = _double_ancestor_spans(spans)


def _double_ancestor_spans(spans: DataFrame) -> DataFrame:
    """Extend each span that has not reached a root with the span ending at its parent."""
    parent_spans = spans.select(
        col("message_id").alias("above"), struct("*").alias("upper")
    )
    extended = join_on(
        spans.filter("above IS NOT NULL"), parent_spans, ["above"]
    ).select(
        "message_id",
        "upper.above",
        "upper.top",
        *[(col(c) + col("upper")[c]).alias(c) for c in ("depth", "total", "scored")],
    )
    return spans.filter("above IS NULL").unionByName(extended).repartition("message_id")


def _with_ancestors(path_nodes: DataFrame, level: DataFrame) -> DataFrame:
    """Add a row for each path node's ancestor at this level's jump distance, if it exists."""
    jumps = level.filter("above IS NOT NULL").select("message_id", "above", "depth")
    node = struct("message_id", "position")
    ancestor = struct(
        col("above").alias("message_id"),
        (col("position") - col("depth")).alias("position"),
    )
    nodes = when(isnull("above"), array(node)).otherwise(array(node, ancestor))
    joined = join_on(path_nodes, jumps, ["message_id"], "left")
    return joined.select("root_id", "rank", "leaf_id", "path_score", inline(nodes))
