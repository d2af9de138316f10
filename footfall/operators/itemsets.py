"""Level-wise frequent itemset mining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    element_at,
    explode,
    posexplode,
    size,
    sort_array,
)

from footfall.operators.cooccurrence import count_cooccurrences
from footfall.operators.joins import join_on, union_by_name
from footfall.session import materialize, materialize_with_metrics


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Emit one row per tail item, appending it to the prefix and keeping later items as tail."""
    return projections.select("*", posexplode("tail").alias("place", "item")).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("tail", col("place") + 2, size("tail")).alias("tail"),
        "groups",
    )


def frequent_itemsets(memberships: DataFrame, min_groups: int) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least `min_groups` groups.

    `memberships` must contain distinct, materialised rows of `group` and a string `item`. The
    result has the sorted `items` and their support count, `groups`. Only frequent items are paired.
    Beyond pairs, each group is projected onto its frequent prefixes and the items known to extend
    them to a frequent itemset. The data collected per group is therefore bounded by the result
    size, regardless of group size.
    """
    frequent_items = (
        memberships.groupBy("item").count().filter(col("count") >= min_groups)
    )
    memberships = materialize(join_on(memberships, frequent_items, ["item"], "semi"))
    pairs = count_cooccurrences(memberships, min_groups).filter(
        col("item") < col("partner")
    )
    itemsets, metrics = materialize_with_metrics(
        pairs.select(
            array("item", "partner").alias("items"), col("shared").alias("groups")
        )
    )
    paired_items = itemsets.select(explode("items").alias("item")).distinct()
    projections = (
        join_on(memberships, paired_items, ["item"], "semi")
        .groupBy("group")
        .agg(sort_array(collect_list("item")).alias("tail"))
        .filter(size("tail") > 2)
        .groupBy("tail")
        .agg(count("*").alias("groups"))
        .withColumn("prefix", array().cast("array<string>"))
    )

    levels, itemset_size = [itemsets], 2
    while metrics["rows"] > itemset_size:
        extensions = itemsets.groupBy(
            F.slice("items", 1, itemset_size - 1).alias("prefix")
        ).agg(collect_list(element_at("items", itemset_size)).alias("extensions"))
        projections = materialize(
            join_on(_extend_prefixes(projections), extensions, ["prefix"])
            .select(
                "prefix", array_intersect("tail", "extensions").alias("tail"), "groups"
            )
            .filter(size("tail") > 1)
        )
        itemsets, metrics = materialize_with_metrics(
            _extend_prefixes(projections)
            .select("prefix", explode("tail").alias("item"), "groups")
            .groupBy(array_append("prefix", col("item")).alias("items"))
            .agg(F.sum("groups").alias("groups"))
            .filter(col("groups") >= min_groups)
        )
        levels.append(itemsets)
        itemset_size += 1
    return union_by_name(levels)
