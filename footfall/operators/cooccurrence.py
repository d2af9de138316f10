"""Exact item co-occurrence counts, such as the number of sessions that contain two products.

Generating all item pairs in a group is quadratic in its size, so it is done only for small groups.
Large groups, typically from bots and shared accounts, use two optimisations to avoid that cost:

* Items that belong to exactly the same large groups form one equivalence class (`kind`), which is
  counted once.
* The largest group of each class is its primary group (`home`). Two classes with the same primary
  group are not paired in it. If they co-occur nowhere else, their count of 1 is below the minimum;
  otherwise another group generates the pair and the primary group is added to its count. The
  largest group overall is the primary group of all its items, so it generates no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from footfall.operators.joins import join_on, union_by_name
from footfall.operators.ranking import top_per_group
from footfall.session import get_parallelism, materialize, materialize_with_metrics

MAX_SMALL_GROUP_SIZE = 512


def count_cooccurrences(
    memberships: DataFrame,
    min_shared: int = 2,
    best: int | None = None,
    max_small_group_size: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Count the shared groups of each (`item`, `partner`) pair that has at least `min_shared`.

    `memberships` must contain distinct, materialised (`group`, `item`) rows. Pairs are returned in
    both directions. If `best` is set, only that many top partners are kept per item, with a `rank`
    column ordered by `shared` descending, then `partner` ascending.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    # Prune early: most items appear in too few groups to reach min_shared with any partner.
    frequent_items = (
        memberships.groupBy("item").count().filter(col("count") >= min_shared)
    )
    memberships = materialize(join_on(memberships, frequent_items, ["item"], "semi"))
    group_sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    large_groups, metrics = materialize_with_metrics(
        group_sizes.filter(col("size") > max_small_group_size)
    )
    if metrics["rows"]:
        small_pairs = _small_group_pairs(
            join_on(memberships, large_groups, ["group"], "anti")
        )
        classes = _ItemClasses(
            join_on(memberships, large_groups, ["group"]), max_small_group_size
        )
        candidates = union_by_name(
            [classes.added_to(small_pairs), classes.item_pairs(min_shared, best)]
        )
        pairs = candidates.groupBy("item", "partner").agg(
            F.max("shared").alias("shared")
        )
    else:
        pairs = _small_group_pairs(memberships)
    pairs = pairs.filter(col("shared") >= min_shared)
    return pairs if best is None else _select_top_partners(pairs, "item", best)


def _select_top_partners(pairs: DataFrame, key_col: str, limit: int) -> DataFrame:
    return top_per_group(pairs, [key_col], [desc("shared"), "partner"], limit)


def _symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    swapped = struct(col(right_col).alias(left_col), col(left_col).alias(right_col))
    return pairs.select(inline(array(struct(left_col, right_col), swapped)), "shared")


def _small_group_pairs(memberships: DataFrame) -> DataFrame:
    later_items = F.slice("items", col("place") + 2, size("items"))
    pairs = (
        memberships.groupBy("group")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", posexplode("items").alias("place", "item"))
        .select("item", explode(later_items).alias("partner"))
        .groupBy("item", "partner")
        .agg(count("*").alias("shared"))
    )
    return _symmetrize_pairs(pairs, "item", "partner")


class _ItemClasses:
    """Equivalence classes of the items in large groups, with class co-occurrence counts."""

    def __init__(self, memberships: DataFrame, tile_size: int) -> None:
        # Identify each class by a 128-bit fingerprint of its groups to avoid collecting them.
        hashes = [
            bit_xor(xxhash64(lit(seed), "group")).alias(f"h{seed}") for seed in (1, 2)
        ]
        self.items = materialize(
            memberships.groupBy("item").agg(
                struct(*hashes).alias("kind"),
                F.max(struct("size", "group"))["group"].alias("home"),
                count("*").alias("groups"),
            )
        )
        class_groups = join_on(memberships, self.items, ["item"]).select(
            "group", "size", "kind", "home"
        )
        self_pairs = self.items.select(
            "kind", col("kind").alias("partner_kind"), "groups"
        )
        self.pairs = materialize(
            self._meetings(class_groups.distinct(), tile_size).union(
                self_pairs.distinct()
            )
        )

    @staticmethod
    def _meetings(class_groups: DataFrame, tile_size: int) -> DataFrame:
        """Count shared groups for class pairs that co-occur outside a common primary group.

        Pair generation is tiled to distribute the work across all tasks.
        """
        chunk = pmod(xxhash64("kind"), ceil(col("size") / tile_size)).alias("chunk")
        chunks = class_groups.groupBy("group", chunk).agg(
            collect_list(struct("kind", "home")).alias("members")
        )
        non_primary = F.filter("members", lambda member: member["home"] != col("group"))
        left_chunks = chunks.select(
            "group", col("chunk").alias("own_chunk"), non_primary.alias("visitors")
        )
        num_partitions = get_parallelism(class_groups.sparkSession) * 4
        left, right = col("visitor"), col("member")
        same_primary_group = F.max((left["home"] == right["home"]).cast("int"))
        cooccurrences = (
            left_chunks.filter(size("visitors") > 0)
            .join(chunks, "group")
            .repartition(num_partitions, "group", "own_chunk", "chunk")
            .select("group", "members", explode("visitors").alias("visitor"))
            .select("group", left, explode("members").alias("member"))
            .filter((right["home"] == col("group")) | (left["kind"] < right["kind"]))
            .groupBy(
                least(left["kind"], right["kind"]).alias("kind"),
                greatest(left["kind"], right["kind"]).alias("partner_kind"),
            )
            .agg((count("*") + same_primary_group).alias("shared"))
        )
        return _symmetrize_pairs(cooccurrences, "kind", "partner_kind")

    def _partners(self) -> DataFrame:
        return self.items.select("item", "kind", "home").toDF(
            "partner", "partner_kind", "its_home"
        )

    def added_to(self, pairs: DataFrame) -> DataFrame:
        """Add each item pair's large-group co-occurrences to its `shared` count."""
        pairs = join_on(pairs, self.items, ["item"], "left")
        pairs = join_on(pairs, self._partners(), ["partner"], "left")
        large_group_counts = self.pairs.withColumnRenamed("shared", "in_large")
        pairs = join_on(pairs, large_group_counts, ["kind", "partner_kind"], "left")
        same_primary_group = (col("home") == col("its_home")).cast("int")
        shared = col("shared") + coalesce("in_large", same_primary_group, lit(0))
        return pairs.select("item", "partner", shared.alias("shared"))

    def item_pairs(self, min_shared: int, best: int | None) -> DataFrame:
        """Return the item pairs that reach `min_shared` from large groups alone.

        Items in a class have the same top partners, excluding themselves. If `best` is set, the
        top `best + 1` are therefore computed once per class to allow for dropping the self-pair.
        """
        partners = self._partners().drop("its_home")
        if best is not None:
            partners = top_per_group(
                partners, ["partner_kind"], ["partner"], best + 1
            ).drop("rank")
        candidates = join_on(
            self.pairs.filter(col("shared") >= min_shared), partners, ["partner_kind"]
        )
        if best is not None:
            candidates = _select_top_partners(candidates, "kind", best + 1)
        pairs = join_on(self.items, candidates, ["kind"]).filter(
            col("item") != col("partner")
        )
        return pairs.select("item", "partner", "shared")
