"""Telling the rows of a corpus apart without relying on their ids.

The operators take *documents*: rows with a `doc_id`, a `text` and any other columns. Ids may be
null or repeated, so a row is known by its id together with a hash of its text. Rows equal in both
are *repeats* of one document. Working columns never meet the caller's, whatever their names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64

from footfall.operators.ranking import top_per_group


def document_key() -> Column:
    """`key`, which is never null and sorts by `key.doc_id`, with null ids last."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    ).alias("key")


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Each row as its `key` and a struct `doc` of all its columns."""
    return docs.select(document_key(), struct("*").alias("doc"))


def deduplicate_by_key(rows: DataFrame) -> DataFrame:
    """One row for each `key`. Every task thins its own repeats before the shuffle."""
    return top_per_group(rows, ["key"], ["key"], 1).drop("rank")


def unwrap_documents(
    rows: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """The columns of `doc` again. Results replace columns of their names, or else follow."""
    results = dict(results or {})
    columns = [
        results.pop(name.lower(), col("doc")[name]).alias(name)
        for name in rows.schema["doc"].dataType.names
    ]
    return rows.select(
        *columns, *[value.alias(name) for name, value in results.items()]
    )


def join_decisions(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Give each row the other columns of the one verdict that has its `key`."""
    results = {name: col(name) for name in verdicts.columns if name != "key"}
    # Kept apart until after the join, the columns that the caller goes on to drop are not shuffled.
    aliases = {name: f"column_{number}" for number, name in enumerate(docs.columns)}
    apart = wrap_documents(docs).select(
        "key", *[col("doc")[n].alias(a) for n, a in aliases.items()]
    )
    doc = struct(*[col(alias).alias(name) for name, alias in aliases.items()])
    return unwrap_documents(apart.join(verdicts, "key").withColumn("doc", doc), results)


def filter_kept_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One unchanged row for each `key` whose verdict is `kept`."""
    kept = verdicts.filter("kept").select("key")
    return unwrap_documents(deduplicate_by_key(wrap_documents(docs)).join(kept, "key"))
