"""Exact set similarity comparison within areas of any size, using tiles of bounded size.

An area is keyed by its main component. Sets in that component only need to be compared with sets
outside it, and each tile emits just enough edges to merge the components it finds similar.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from footfall.llm.jaccard import is_similar
from footfall.operators.joins import join_on
from footfall.session import materialize, store

# Target block size in shingles, or in sets if the sets are small.
BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 512

# In areas with more blocks than this, a linear pass first prunes sets that cannot have a match.
_CROWDED_BLOCKS = 4
_MATRIX_COLUMNS = 4096


def links_between_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges that connect every pair of components with similar sets in the same area.

    Expects the columns `area`, `node`, `component` and `shingles`.
    """
    sets = store(sets.withColumn("size", size("shingles").cast("long")), "areas")
    large_areas = _block_counts(sets).filter(
        col("outer") + col("inner") > _CROWDED_BLOCKS
    )
    if not (large_areas := materialize(large_areas)).isEmpty():
        sets = sets.join(
            materialize(_find_isolated_sets(sets, large_areas, threshold)),
            ["area", "node"],
            "anti",
        )

    def compare(tile: pa.Table) -> pa.Table:
        return _tile_links(tile, threshold)

    return (
        _replicate_to_tiles(sets)
        .groupBy("area", "row", "column")
        .applyInArrow(compare, "a long, b long")
    )


def _is_outside_main_component() -> Column:
    return col("component") != col("area")


def _block_counts(sets: DataFrame) -> DataFrame:
    """Return each area's `inner` (main component) and `outer` block counts and minimum set size."""
    block_fraction = greatest(col("size") / BLOCK_SHINGLES, lit(1 / BLOCK_SETS))
    return sets.groupBy("area").agg(
        ceil(
            F.sum(when(_is_outside_main_component(), block_fraction).otherwise(0))
        ).alias("outer"),
        ceil(
            F.sum(when(_is_outside_main_component(), 0).otherwise(block_fraction))
        ).alias("inner"),
        F.min("size").alias("smallest"),
    )


def _find_isolated_sets(
    sets: DataFrame, areas: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find sets with too many unshared shingles to match any other set in their area.

    Examples are documents that share only one passage, and heavily edited copies.
    """
    members = join_on(sets, areas.select("area", "smallest"), ["area"])
    shingles = members.select("area", "node", explode("shingles").alias("shingle"))
    doc_freqs = shingles.groupBy("area", "shingle").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    unshared = (
        doc_freqs.filter("holders = 1")
        .groupBy("area", "node")
        .agg(count("*").alias("own"))
    )
    shared = col("size") - col("own")
    can_match = is_similar(
        shared, col("size") + greatest(shared, "smallest"), threshold
    )
    return (
        members.join(unshared, ["area", "node"])
        .filter(~can_match)
        .select("area", "node")
    )


def _replicate_to_tiles(sets: DataFrame) -> DataFrame:
    """Hash each set into a `block` and replicate it to every tile that includes that block."""
    outer = col("outer")
    inner = col("inner")
    node_hash = xxhash64("node")
    block = when(_is_outside_main_component(), pmod(node_hash, outer)).otherwise(
        outer + pmod(node_hash, inner)
    )
    paired_blocks = sequence(
        lit(0), outer + when(_is_outside_main_component(), inner).otherwise(0) - 1
    )
    return (
        join_on(sets, _block_counts(sets).filter(outer > 0), ["area"])
        .select(
            "area",
            "component",
            "shingles",
            block.alias("block"),
            explode(paired_blocks),
        )
        .withColumns({"row": least("block", "col"), "column": greatest("block", "col")})
    )


def _tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    blocks = tile["block"].to_numpy()
    components = tile["component"].to_numpy()
    rows, columns = (
        np.flatnonzero(blocks == tile[axis][0].as_py()) for axis in ("row", "column")
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    overlaps = _overlap_matrix(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes, rows, columns
    )
    matches = is_similar(overlaps, sizes[rows, None] + sizes[columns], threshold)

    labels = components.copy()
    for row in np.flatnonzero(matches.any(axis=1)):
        labels_to_merge = labels[[rows[row], *columns[matches[row]]]]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    is_relabeled = labels != components
    return pa.table({"a": components[is_relabeled], "b": labels[is_relabeled]})


def _overlap_matrix(
    shingles: np.ndarray, sizes: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Count the shingles that each set in `rows` shares with every other set in `columns`."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    doc_freqs = np.unique(shingles, return_counts=True)[1]
    set_ids = set_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    shingle_ids = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    for base in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        start, end = np.searchsorted(shingle_ids, [base, base + _MATRIX_COLUMNS])
        incidence = np.zeros(
            (len(sizes), min(_MATRIX_COLUMNS, len(doc_freqs) - base)), np.float32
        )
        incidence[set_ids[start:end], shingle_ids[start:end] - base] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlaps
