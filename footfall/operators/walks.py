"""Random walks over weighted edges with `source`, `target` and `weight` columns."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from footfall.functions.measures import sum_or_zero
from footfall.operators.joins import SaltedRows, join_on, union_by_name
from footfall.session import materialize, materialize_with_metrics

STEPS_PER_JOB = 6


def with_exit_edges(edges: DataFrame, exit_state: str) -> DataFrame:
    """Add an edge from each state to `exit_state`, weighted by its excess of inflow over outflow.

    This infers where sequences end from transition counts, without finding each sequence's last
    row. Any extra columns are null for the new edges.
    """
    source = col("source")
    target = col("target")
    weight = col("weight")
    extra_cols = edges.drop("source", "target", "weight").columns
    inflow = struct(target.alias("source"), lit(exit_state).alias("target"), weight)
    outflow = struct(source, lit(exit_state).alias("target"), (-weight).alias("weight"))
    extra_aggs = [
        F.max(when(target != exit_state, col(name))).alias(name) for name in extra_cols
    ]
    return (
        edges.select(
            inline(array(struct(source, target, weight), inflow, outflow)), *extra_cols
        )
        .groupBy(source, target)
        .agg(F.sum(weight).alias("weight"), *extra_aggs)
        .filter(weight > 0)
    )


def with_transition_probabilities(edges: DataFrame) -> DataFrame:
    """Normalise edge weights into transition probabilities (`chance`) that sum to 1 per source."""
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    probability = (col("weight") / col("total")).alias("chance")
    return join_on(edges, totals, ["source"]).select("source", "target", probability)


def compute_removal_probabilities(
    edges: DataFrame, start: str, goal: str, tolerance: float = 1e-6
) -> DataFrame:
    """For each `state`, compute the probability of reaching `goal` from `start` if it is removed.

    The edges must form an absorbing Markov chain: every state is reachable from `start`, every walk
    ends in `goal` or another state with no outgoing edges, and no walk returns to `start`. The
    result has `base_chance` and `chance_without`, each with an error of at most `tolerance` times
    the baseline probability.

    The chain is not solved separately for each state. A state's contribution is its expected visit
    count times its probability of reaching the goal. Its removal effect is that contribution minus
    the part that returns to the state.
    """
    # Drop self-loops: they affect neither which states a walk visits nor where it ends.
    chain = materialize(
        with_transition_probabilities(edges.filter(col("source") != col("target")))
    )
    endpoints = chain.select(explode(array("source", "target")).alias("state"))
    states = materialize(endpoints.distinct())
    base_prob = 0.0
    losses = states.withColumn("loss", lit(0.0))
    if not states.filter(col("state") == goal).isEmpty():
        contributions, base_prob, length_bound = _compute_state_contributions(
            chain, states, start, goal, tolerance / 2
        )
        corrections = _compute_return_corrections(
            chain, states, contributions, goal, tolerance / 2 * base_prob / length_bound
        )
        losses = union_by_name(
            [losses, contributions.toDF("state", "loss"), corrections]
        )
    prob_after_removal = greatest(base_prob - F.sum("loss"), lit(0.0))
    return (
        losses.filter(~col("state").isin(start, goal))
        .groupBy("state")
        .agg(
            lit(base_prob).alias("base_chance"),
            prob_after_removal.alias("chance_without"),
        )
    )


def _compute_state_contributions(
    chain: DataFrame, states: DataFrame, start: str, goal: str, tolerance: float
) -> tuple[DataFrame, float, float]:
    """Return state contributions, the baseline probability and a bound on expected walk length.

    Three quantities are propagated together: `visits` forward from the start, `onward` backward
    from the goal, and `alive`, the probability that a walk from each state survives this many
    steps. The maximum survival probability bounds the truncation error.
    """
    quantity, state, mass, total = map(col, ("quantity", "state", "mass", "total"))
    quantities = explode(lit(["visits", "onward", "alive"]))
    is_forward = quantity == "visits"
    edges = chain.withColumn("quantity", quantities).select(
        quantity,
        when(is_forward, col("source")).otherwise(col("target")).alias("state"),
        when(is_forward, col("target")).otherwise(col("source")).alias("next"),
        "chance",
    )
    mass_df = states.withColumn("quantity", quantities)
    # Zero-probability self-loops carry each state's total to the next step without moving mass.
    transitions = union_by_name(
        [edges, mass_df.withColumns({"next": state, "chance": lit(0.0)})]
    )
    has_initial_mass = when(is_forward, state == start).otherwise(
        (quantity == "alive") | (state == goal)
    )
    mass_df = mass_df.withColumns(
        {"mass": has_initial_mass.cast("double"), "total": lit(0.0)}
    )
    next_mass = F.sum(mass * col("chance"))
    previous_total = sum_or_zero(when(col("next") == state, total))

    with SaltedRows(transitions, ["quantity", "state"]).pinned() as join_transitions:
        for steps in count(STEPS_PER_JOB, STEPS_PER_JOB):
            for _ in range(STEPS_PER_JOB):
                sums = (
                    join_transitions(mass_df)
                    .groupBy(quantity, "next")
                    .agg(next_mass, next_mass + previous_total)
                )
                mass_df = sums.toDF("quantity", "state", "mass", "total")
            mass_df, metrics = materialize_with_metrics(
                mass_df,
                alive=F.max(when(quantity == "alive", mass)),
                base=sum_or_zero(when(is_forward & (state == goal), total)),
            )
            if metrics["alive"] < 1:
                length_bound = steps / (1 - metrics["alive"])
                if (
                    metrics["alive"] * (2 * length_bound + 1)
                    <= tolerance * metrics["base"]
                ):
                    break

    visits, goal_prob = (
        sum_or_zero(when(quantity == n, total)) for n in ("visits", "onward")
    )
    contributions = (
        mass_df.filter(state != goal)
        .groupBy(state)
        .agg((visits * goal_prob).alias("mass"))
    )
    return contributions, metrics["base"], length_bound


def _compute_return_corrections(
    chain: DataFrame,
    states: DataFrame,
    contributions: DataFrame,
    goal: str,
    push_threshold: float,
) -> DataFrame:
    """Compute the part of each `state`'s contribution that returns to it, as a negative `loss`.

    Uses backward push (Andersen et al., WAW 2007). Residual mass accumulates in place until it
    exceeds `push_threshold`, and mass that returns to its origin is absorbed in the goal state.
    Once nothing is left to push, the residual could return at most `push_threshold` per step of a
    walk. Contributions of rare states are never pushed, which avoids an all-pairs computation.
    """
    origin, state, mass, is_pushed = map(col, ("origin", "state", "mass", "is_moving"))
    reverse_edges = chain.toDF("next", "state", "chance").withColumn(
        "is_moving", lit(True)
    )
    self_loops = states.withColumns(
        {"next": state, "chance": lit(1.0), "is_moving": lit(False)}
    )
    should_push = (mass > push_threshold) & (state != goal)
    next_state = when(is_pushed & (col("next") == origin), goal).otherwise(col("next"))
    mass_df = contributions.withColumn("origin", state)
    pending = True
    with SaltedRows(
        union_by_name([reverse_edges, self_loops]), ["state", "is_moving"]
    ).pinned() as join_transitions:
        while pending:
            for _ in range(STEPS_PER_JOB):
                pushed = join_transitions(mass_df.withColumn("is_moving", should_push))
                sums = pushed.groupBy(origin, next_state).agg(
                    F.sum(mass * col("chance"))
                )
                mass_df = sums.toDF("origin", "state", "mass")
            mass_df, metrics = materialize_with_metrics(
                mass_df, under_way=count_if(should_push)
            )
            pending = metrics["under_way"]
    return mass_df.filter(state == goal).select(
        origin.alias("state"), (-mass).alias("loss")
    )
