"""The dimensional model: a fact table, seven dimensions and the product price history.

Surrogate keys are hashes of natural keys, so they are stable across loads and the fact table can
be written directly from the events, avoiding seven joins on skewed keys such as user or device.
On a rare hash collision, the new member is rehashed and its facts use the reassigned key.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from footfall.functions import utc
from footfall.operators.joins import join_on, union_by_name
from footfall.operators.windows import SlicedWindow
from footfall.quality.rules import MAX_PRICE
from footfall.session import (
    create_literal_df,
    materialize,
    materialize_with_metrics,
    run_concurrently,
)
from footfall.sinks.warehouse import Warehouse

DIMENSIONS = ("user", "product", "category", "device", "campaign", "country", "date")
FACT_TABLE = "fact_events"

# With a 64-bit hash, about 500 out of 100 billion members are expected to collide.
MAX_MOVED_MEMBERS = 10_000

_MEMBER_SCHEMA = "natural_key string, surrogate_key bigint"
_FACT_FIELDS = ("event_id", "session_id", "timestamp", "event_type", "price", "revenue")


def _natural_keys() -> dict[str, Column]:
    return {
        "user": col("user_id"),
        "product": col("product_id"),
        "category": col("category"),
        "device": col("device_type"),
        "campaign": col("ad_campaign_id"),
        "country": col("location.country"),
        "date": utc.date_of().cast("string"),
    }


def _explode_dimensions(values: Mapping[str, Column], output_col: str) -> Column:
    """Explode into one row per dimension, with the dimension's value in `output_col`."""
    structs = [
        struct(lit(d).alias("dimension"), v.alias(output_col))
        for d, v in values.items()
    ]
    return inline(array(*structs))


class StarSchema:
    """The `fact_events` and `dim_<dimension>` tables of a warehouse.

    Every dimension has one unknown member, with a null natural key, for facts without a value.
    """

    def __init__(self, warehouse: Warehouse, key_bits: int = 64) -> None:
        self.warehouse = warehouse
        self.key_bits = key_bits
        self.facts = warehouse.table(FACT_TABLE, "date")
        schema = StructType.fromDDL(_MEMBER_SCHEMA)
        self.dimensions = {
            d: warehouse.table(f"dim_{d}", schema=schema) for d in DIMENSIONS
        }

    def members(self) -> DataFrame:
        """Return the members of all dimensions."""
        dimension_dfs = [
            t.read().withColumn("dimension", lit(d)) for d, t in self.dimensions.items()
        ]
        return union_by_name(dimension_dfs)

    def load(self, events: DataFrame, load_id: str) -> DataFrame:
        """Append new dimension members, then the event facts, and return the result of `check`."""
        new_members = self._new_members(events)

        def load_dimension(dimension: str) -> None:
            members = new_members.filter(col("dimension") == dimension).drop(
                "dimension"
            )
            self.dimensions[dimension].append(members, load_id)
            self.warehouse.register(self.dimensions[dimension], load_id)

        run_concurrently(self.warehouse.spark, load_dimension, DIMENSIONS)
        keys = [
            key.alias(f"{dimension}_key")
            for dimension, key in self._fact_keys().items()
        ]
        self.facts.append(
            events.select(*keys, *_FACT_FIELDS, utc.date_of().alias("date")), load_id
        )
        self.warehouse.register(self.facts, load_id)
        return self.check()

    def check(self) -> DataFrame:
        """Validate referential integrity and return the fact count and revenue per member.

        Raises ValueError unless every fact key matches exactly one dimension member.
        """
        fact_keys = {dimension: col(f"{dimension}_key") for dimension in DIMENSIONS}
        fact_totals = (
            self.facts.read()
            .select(_explode_dimensions(fact_keys, "surrogate_key"), "revenue")
            .groupBy("dimension", "surrogate_key")
            .agg(F.count("*").alias("fact_rows"), F.sum("revenue").alias("revenue"))
        )
        member_counts = (
            self.members()
            .groupBy("dimension", "surrogate_key")
            .agg(
                F.count("*").alias("owners"), F.min("natural_key").alias("natural_key")
            )
        )
        key_usage, metrics = materialize_with_metrics(
            fact_totals.join(member_counts, ["dimension", "surrogate_key"], "left"),
            broken=count_if(~col("owners").eqNullSafe(1)),
        )
        if metrics["broken"]:
            raise ValueError(
                f"{metrics['broken']} fact keys do not have exactly one member"
            )
        return key_usage.select(
            "dimension", "natural_key", "surrogate_key", "fact_rows", "revenue"
        )

    def _hashed(self, natural_key: Column | str, attempt: int = 0) -> Column:
        return shiftright(xxhash64(lit(attempt), natural_key), 64 - self.key_bits)

    def _new_members(self, events: DataFrame) -> DataFrame:
        """Return the new dimension members in `events`, each with a unique surrogate key."""
        unknown_members = create_literal_df(
            self.warehouse.spark, [(d,) for d in DIMENSIONS], "dimension string"
        )
        required = union_by_name(
            [
                events.select(_explode_dimensions(_natural_keys(), "natural_key")),
                unknown_members,
            ]
        )
        existing = self.members()
        missing = join_on(
            required.distinct(), existing, ["dimension", "natural_key"], "anti"
        )
        members = union_by_name(
            [existing, missing.withColumns({"is_new": lit(True), "clashes": lit(True)})]
        )
        members_per_key = F.count("*").over(
            Window.partitionBy("dimension", "surrogate_key")
        )
        for attempt in count():
            key = when(col("clashes"), self._hashed("natural_key", attempt))
            keyed = members.withColumn(
                "surrogate_key", key.otherwise(col("surrogate_key"))
            )
            flagged = keyed.withColumn("clashes", col("is_new") & (members_per_key > 1))
            members, metrics = materialize_with_metrics(
                flagged, clashes=count_if("clashes")
            )
            if not metrics["clashes"]:
                return members.filter("is_new").drop("is_new", "clashes")

    def _fact_keys(self) -> dict[str, Column]:
        """Return an expression per dimension that computes an event's surrogate key."""
        is_rehashed = col("surrogate_key") != self._hashed("natural_key")
        rehashed_members = (
            self.members().filter(is_rehashed).limit(MAX_MOVED_MEMBERS + 1).collect()
        )
        if len(rehashed_members) > MAX_MOVED_MEMBERS:
            raise ValueError(
                f"Keys of {self.key_bits} bits are too short for these dimensions"
            )
        keys = {}
        for dimension, natural_key in _natural_keys().items():
            overrides = [
                when(natural_key.eqNullSafe(member.natural_key), member.surrogate_key)
                for member in rehashed_members
                if member.dimension == dimension
            ]
            keys[dimension] = coalesce(*overrides, self._hashed(natural_key))
        return keys


def price_history(events: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 price history, with periods numbered by `version`.

    Out-of-range prices are ignored. If several prices share a timestamp, the highest is used.
    """
    is_valid_price = col("price").between(0, MAX_PRICE)
    valid_events = events.dropna(subset=["product_id", "timestamp"]).filter(
        is_valid_price
    )
    window = SlicedWindow.over_time(valid_events, ["product_id"], ["timestamp"])
    observations = valid_events.groupBy("product_id", "timestamp").agg(
        F.max("price").alias("price")
    )
    numbered = window.scan(
        observations,
        previous={"earlier_price": col("price")},
        running={"position": lit(1)},
        overall={"all_observations": lit(1)},
    )
    changes = materialize(
        numbered.filter(~col("price").eqNullSafe(col("earlier_price")))
    )

    # Each change closes the previous version. A product's last change also emits its open version.
    change = struct("price", "timestamp", "position")
    versions = window.scan(
        changes,
        previous={"before": change},
        running={"version": lit(1)},
        overall={"all_versions": lit(1)},
    )

    def build_period(
        version: Column, start: Column, valid_to: Column, next_position: Column
    ) -> Column:
        return struct(
            version.alias("version"),
            start["price"].alias("price"),
            start["timestamp"].alias("valid_from"),
            valid_to.alias("valid_to"),
            (next_position - start["position"]).alias("observations"),
        )

    version = col("version")
    null_timestamp = lit(None).cast("timestamp")
    closed_period = build_period(
        version - 1, col("before"), col("timestamp"), col("position")
    )
    open_period = build_period(
        version, change, null_timestamp, col("all_observations") + 1
    )
    is_last = version == col("all_versions")
    periods = array(when(version > 1, closed_period), when(is_last, open_period))
    return versions.select("product_id", inline(array_compact(periods)))
