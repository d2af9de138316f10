"""Approximate nearest neighbour search by cosine similarity, with a collision index per shard.

Each query block is paired with each vector shard, so neither side has to fit in memory. Tasks emit
only the top k matches per query from each shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from footfall.llm.collisions import PROJECTIONS, CollisionIndex
from footfall.llm.tasks import ship_library
from footfall.operators.ranking import top_per_group
from footfall.session import materialize_with_metrics

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MAX_TASKS = 200_000


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds the `k` nearest neighbours in a DataFrame with `vec_id` and `embedding` columns.

    More `projections` leave fewer candidates to verify; zero gives an exact brute-force search.
    Vector shards and query blocks hold about `block_rows` rows each.
    """

    k: int = 5
    projections: int = PROJECTIONS
    block_rows: int = 8192

    def search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return each `query_id`'s neighbours: 1-based `rank`, `vec_id` and exact cosine `score`.

        Ties are broken by the smaller id. A query never matches its own id or vectors of a
        different dimension. Null ids, null or zero vectors, and vectors with null or non-finite
        elements are ignored. Duplicate rows count once. Different vectors with the same id are
        separate candidates, but share one result list as queries. The result is empty if either
        input is empty.
        """
        ship_library(vectors.sparkSession)
        (vectors, num_shards), (queries, num_blocks) = map(
            self._in_blocks, (vectors, queries)
        )
        tiles = (
            vectors.withColumnRenamed("part", "shard")
            .withColumns({"is_query": lit(False)})
            .withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
            .unionByName(
                queries.withColumnRenamed("part", "block")
                .withColumns({"is_query": lit(True)})
                .withColumn("shard", explode(sequence(lit(0), lit(num_shards - 1))))
            )
        )

        def search_tile(tile: pa.Table) -> pa.Table:
            return self._search_tile(tile)

        # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
        num_partitions = min(2 * num_shards * num_blocks, _MAX_TASKS)
        keys = ["dimensions", "shard", "block"]
        grouped = tiles.repartition(num_partitions, *keys).groupBy(*keys)
        matches = grouped.applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )
        top_k = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], self.k)
        return top_k.select("query_id", "rank", "vec_id", "score")

    def recall(self, vectors: DataFrame, queries: DataFrame) -> float | None:
        """Return recall against an exact search, or None if there are no true neighbours."""
        join_keys = ["query_id", "vec_id"]
        exact = replace(self, projections=0).search(vectors, queries)
        found = (
            self.search(vectors, queries)
            .select(*join_keys, lit(1).alias("found"))
            .distinct()
        )
        return (
            exact.join(found, join_keys, "left")
            .agg(avg(zeroifnull("found")))
            .first()[0]
        )

    def _in_blocks(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Return distinct valid rows with a hash partition id (`part`), and the partition count."""
        is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
        is_nonzero = exists("embedding", lambda x: x != 0)
        valid_df = df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        valid_df = valid_df.select(col("vec_id").cast("long"), "embedding").distinct()
        valid_df, metrics = materialize_with_metrics(valid_df)
        num_parts = max(1, math.ceil(metrics["rows"] / self.block_rows))
        part_id = pmod(xxhash64("vec_id", "embedding"), lit(num_parts))
        return (
            valid_df.withColumns({"dimensions": size("embedding"), "part": part_id}),
            num_parts,
        )

    def _search_tile(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        queries = tile.filter(tile["is_query"])
        corpus = tile.filter(pc.invert(tile["is_query"]))
        if not (len(queries) and len(corpus)):
            return _MATCH_SCHEMA.empty_table()
        ids = corpus["vec_id"].to_numpy()
        vectors = _unit_vectors(corpus)
        index = (
            CollisionIndex(vectors, self.k, self.projections)
            if self.projections
            else None
        )
        matches = []
        for query_id, query in zip(
            queries["vec_id"].to_pylist(), _unit_vectors(queries)
        ):
            num_neighbours = self.k + np.count_nonzero(ids == query_id)
            rows = (
                index.candidates(query, num_neighbours)
                if index
                else np.arange(len(ids))
            )
            rows = rows[ids[rows] != query_id]
            # Unlike a matrix product, a row-wise sum gives identical vectors identical scores.
            scores = (vectors[rows] * query).sum(axis=1)
            top_k = np.lexsort((ids[rows], -scores))[: self.k]
            matches.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
        return pa.table(list(map(np.concatenate, zip(*matches))), schema=_MATCH_SCHEMA)


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .reshape(len(table), -1)
        .astype(float)
    )
    # Scaling by a power of two is exact and avoids overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
