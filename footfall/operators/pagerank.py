"""Weighted PageRank by power iteration.

Scores are scaled so that teleportation contributes 1 to each node. An iteration is then just a
join and a sum, with no global aggregate. Edges are shuffled once, and scores are checkpointed
every few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from footfall.operators.joins import SaltedRows, union_by_name
from footfall.operators.walks import STEPS_PER_JOB, with_transition_probabilities
from footfall.session import materialize, materialize_with_metrics


def _build_self_loops(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build a zero-probability self-loop per node so that no iteration drops the node.

    Each self-loop also stores the node's teleport probability in `jumps`.
    """
    source_nodes = edges.select(
        col("source").alias("node"), lit(1 - damping).alias("jumps")
    )
    return (
        union_by_name([nodes.select("node", lit(1.0).alias("jumps")), source_nodes])
        .groupBy(col("node").alias("source"))
        .agg(F.min("jumps").alias("jumps"))
        .withColumns({"target": col("source"), "chance": lit(0.0)})
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from (`source`, `target`, `weight`) edges.

    Dangling nodes always teleport. The algorithm has converged when the L1 change in one iteration
    is at most `tolerance` times the total score.
    """
    transitions = materialize(
        union_by_name(
            [
                with_transition_probabilities(edges),
                _build_self_loops(nodes, edges, damping),
            ]
        )
    )
    score = col("score")
    is_self_loop = col("jumps").isNotNull()
    next_source = col("target").alias("source")
    next_score = (1 + damping * F.sum(score * col("chance"))).alias("score")
    metric_inputs = [
        F.max(when(is_self_loop, score)).alias("before"),
        F.max("jumps").alias("jumps"),
    ]
    metric_exprs = {
        "score": F.sum(score),
        "jumping": F.sum(score * col("jumps")),
        "moved": F.sum(F.abs(score - col("before"))),
    }

    scores = transitions.filter(is_self_loop).select(
        "source", lit(1 / (1 - damping)).alias("score")
    )
    with SaltedRows(transitions, ["source"]).pinned() as join_transitions:
        while True:
            for _ in range(STEPS_PER_JOB - 1):
                scores = join_transitions(scores).groupBy(next_source).agg(next_score)
            scores, metrics = materialize_with_metrics(
                join_transitions(scores)
                .groupBy(next_source)
                .agg(next_score, *metric_inputs),
                **metric_exprs,
            )
            if not metrics["rows"] or metrics["moved"] <= tolerance * metrics["score"]:
                return scores.select("source", score / lit(metrics["score"])).toDF(
                    "node", "score"
                )
            rescaled = score * metrics["rows"] / metrics["jumping"]
            scores = scores.select("source", rescaled.alias("score"))
