"""Product recommendations using item-based collaborative filtering.

Two products are neighbours if a user interacts with them consecutively. Candidates are the
neighbours of a user's seen products, each scored by its strongest edge; remaining slots are
backfilled with the most popular unseen products. Results are exact: an edge is pruned only if it
provably cannot reach the user's top N. Products are keyed by popularity rank (`place`), a compact
join key that also breaks ties.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    stack,
    when,
    zeroifnull,
)

from footfall.functions.measures import is_type
from footfall.operators.joins import join_on, union_by_name
from footfall.operators.ranking import top_per_group
from footfall.operators.windows import SlicedWindow
from footfall.schema import ADD_TO_CART, PURCHASE
from footfall.session import get_parallelism, materialize, materialize_with_metrics

RECOMMENDATIONS_PER_USER = 10

# Target number of seen user-product pairs per task when aggregating candidate scores.
KNOWN_PER_TASK = 200_000

# A product's edges are bucketed into tiers that double in size. This many seed the initial top N.
_CANDIDATE_TIERS = 2

# Pseudo-count added to a product's transitions, so edges of low-traffic products are not overrated.
_PRIOR_TRANSITIONS = 30

# Weight of an add-to-cart or purchase relative to a view.
_INTENT_WEIGHT = 2.0


@dataclass(frozen=True)
class HitRateReport:
    """Model and popularity-baseline hits among users who later interacted with an unseen product."""

    test_users: int
    hits: int
    popular_hits: int


def _proximity_tier(rank_col: str) -> Column:
    return length(F.bin(rank_col))


class Recommender:
    """Item-based recommender trained on events with a non-null user, product and timestamp."""

    def __init__(
        self, history: DataFrame, list_length: int = RECOMMENDATIONS_PER_USER
    ) -> None:
        self.list_length = list_length
        self._history = history.dropna(subset=["user_id", "product_id", "timestamp"])
        weight = when(is_type(ADD_TO_CART, PURCHASE), _INTENT_WEIGHT).otherwise(1.0)
        interactions = self._history.groupBy("user_id", "product_id").agg(
            F.max(weight).alias("weight")
        )
        interactions, metrics = materialize_with_metrics(interactions)
        self._tasks = max(
            get_parallelism(history.sparkSession), metrics["rows"] // KNOWN_PER_TASK
        )
        self._products, metrics = materialize_with_metrics(
            self._by_popularity(interactions)
        )
        self._catalogue_size = metrics["rows"]
        self._known = materialize(self._placed(interactions, "product_id", "place"))

    @staticmethod
    def _by_popularity(interactions: DataFrame) -> DataFrame:
        """Rank products by descending user count, breaking ties by product ID."""
        products = interactions.groupBy("product_id").agg(
            lit("all").alias("catalogue"), (-count("*")).alias("rarity")
        )
        window = SlicedWindow(
            ["catalogue"], ["rarity", "product_id"], None, is_hot=lit(True)
        )
        return window.scan(products, running={"place": lit(1)}).select(
            "product_id", "place"
        )

    def _placed(self, df: DataFrame, product_col: str, rank_col: str) -> DataFrame:
        return join_on(
            df, self._products.toDF(product_col, rank_col), [product_col]
        ).drop(product_col)

    def _links(self) -> DataFrame:
        """Return each product's edges with their `strength` and `nearness` rank (1 is strongest)."""
        order_cols = ["timestamp", "product_id"]
        events = self._history.select("user_id", *order_cols)
        transitions = SlicedWindow.over_time(events, ["user_id"], order_cols).scan(
            events.distinct(), previous={"other_id": col("product_id")}
        )
        pair_cols = ["product_id", "other_id"]
        pairs = (
            transitions.filter(col("product_id") != col("other_id"))
            .groupBy(
                least(*pair_cols).alias("one"), greatest(*pair_cols).alias("other")
            )
            .agg(count_distinct("user_id").alias("users"))
        )
        pairs = self._placed(self._placed(pairs, "one", "a"), "other", "b")
        edges = materialize(
            pairs.select(
                stack(lit(2), "a", "b", "b", "a").alias("place", "neighbour"), "users"
            )
        )
        window = SlicedWindow(["place"], ["weakness", "neighbour"], None, lit(True))
        ranked = window.scan(
            edges.withColumn("weakness", -col("users")),
            running={"nearness": lit(1)},
            overall={"moves": col("users")},
        )
        strength = (col("users") / (col("moves") + _PRIOR_TRANSITIONS)).alias(
            "strength"
        )
        return ranked.select("place", "neighbour", "nearness", strength)

    def _votes(self) -> DataFrame:
        """Generate each user's candidate products with their edge-based `score`.

        Each product's strongest few edges produce an initial top N. The remaining edges can only
        improve it, so if it is full, those scoring below its last entry are pruned.

        For a user with K seen products, at most K of a product's edges lead to seen products, so
        only its top K + N edges matter. Joining on tiers that double in size avoids generating
        rows for the tiers beyond that limit.
        """
        edges = materialize(
            self._links().withColumn("tier", _proximity_tier("nearness"))
        )
        is_top_tier = col("tier") <= _CANDIDATE_TIERS
        score = col("weight") * col("strength")
        candidate_cols = [
            "user_id",
            col("neighbour").alias("place"),
            score.alias("score"),
        ]
        initial_candidates = join_on(self._known, edges.filter(is_top_tier), ["place"])
        top_n = materialize(self._best(initial_candidates.select(*candidate_cols)))

        thresholds = top_n.filter(col("rank") == self.list_length).selectExpr(
            "user_id", "score AS bar"
        )
        limits = self._known.groupBy("user_id").agg(
            (count("*") + self.list_length).alias("need")
        )
        probes = join_on(
            self._known, join_on(limits, thresholds, ["user_id"], "left"), ["user_id"]
        )
        is_eligible = (score >= zeroifnull("bar")) & (col("nearness") <= col("need"))
        # Join a tier only if its first (strongest) edge is eligible.
        first_edges = edges.filter(~is_top_tier & (bit_count("nearness") == 1))
        probes = join_on(probes, first_edges, ["place"]).filter(is_eligible)
        probes = probes.drop("neighbour", "nearness", "strength")
        extra_candidates = join_on(
            probes, edges.filter(~is_top_tier), ["place", "tier"]
        ).filter(is_eligible)
        return top_n.drop("rank").unionByName(extra_candidates.select(*candidate_cols))

    def _best(self, candidates: DataFrame) -> DataFrame:
        """Return each user's top N unseen products, with their maximum `score` and their `rank`.

        Candidates are repartitioned before aggregation. Otherwise, partial aggregation would run
        in the join task, which would hold many times the rows it was sized for.
        """
        unseen = (
            union_by_name([candidates, self._known])
            .repartition(self._tasks, "user_id", "place")
            .groupBy("user_id", "place")
            .agg(F.max("score").alias("score"), count("weight").alias("known"))
            .filter(col("known") == 0)
            .drop("known")
        )
        return top_per_group(
            unseen, ["user_id"], [desc("score"), "place"], self.list_length
        )

    def _popular_candidates(self) -> DataFrame:
        """Return a superset of each user's most popular unseen products, as popularity ranks.

        These lie at the start of the first gaps between the ranks of the user's seen products, so
        this works equally well for a user who has seen almost the whole catalogue.
        """
        popularity_rank = col("place")
        boundaries = posexplode(
            array(popularity_rank, popularity_rank + 1, lit(1))
        ).alias("edge", "place")
        gaps = (
            self._known.select("user_id", boundaries)
            .groupBy("user_id", popularity_rank)
            .agg(F.min("edge").alias("edge"))
            .filter((col("edge") > 0) & (popularity_rank <= self._catalogue_size))
        )
        end = least(
            popularity_rank + self.list_length - col("rank"), lit(self._catalogue_size)
        )
        first_gaps = top_per_group(
            gaps, ["user_id"], [popularity_rank], self.list_length
        )
        return first_gaps.select(
            "user_id", explode(sequence(popularity_rank, end)).alias("place")
        )

    def recommend(self) -> DataFrame:
        """Return each user's top N unseen products, or fewer if the catalogue is exhausted."""
        popular = self._popular_candidates().withColumn("score", lit(0.0))
        top_n = self._best(self._votes().unionByName(popular))
        recs = join_on(top_n, self._products, ["place"])
        return recs.select("user_id", "rank", "product_id", "score")

    def hit_report(self, recs: DataFrame, test_events: DataFrame) -> HitRateReport:
        """Evaluate recommendations on holdout events against a popularity baseline.

        The baseline lists are never built. A user counts as a baseline hit if the most popular new
        product they interacted with ranks in the top N of their unseen products.
        """
        join_keys = ["user_id", "product_id"]
        interactions = join_on(
            test_events.select(*join_keys).dropna().distinct(), recs, join_keys, "left"
        )
        interactions = join_on(interactions, self._products, ["product_id"], "left")
        user_outcomes = (
            join_on(interactions, self._known, ["user_id", "place"], "anti")
            .groupBy("user_id")
            .agg(
                F.min("place").alias("best_place"), (count("rank") > 0).alias("is_hit")
            )
        )
        test_users = (
            join_on(self._known, user_outcomes, ["user_id"])
            .groupBy(*user_outcomes.columns)
            .agg(count_if(col("place") < col("best_place")).alias("known_above"))
        )
        is_baseline_hit = col("best_place") - col("known_above") <= self.list_length
        counts = test_users.agg(
            count("*"), count_if("is_hit"), count_if(is_baseline_hit)
        )
        return HitRateReport(*counts.first())
