"""A crawler that infers the schema of the raw data lake and keeps a catalog table in sync with it.

Field observations are stored in the `<name>_sightings` table, one row per date and field. The
schema is derived from the full history, so a column remains after its source files are deleted.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    map_from_entries,
    md5,
    parse_json,
    schema_of_variant,
    size,
    when,
    year,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from footfall.functions import utc
from footfall.functions.documents import json_kind, with_variant
from footfall.functions.literals import string_array
from footfall.operators.joins import union_by_name
from footfall.session import materialize, materialize_with_metrics
from footfall.sinks.current import CurrentTable
from footfall.sinks.folders import Folder
from footfall.sinks.tables import collect_distinct_dates
from footfall.sinks.warehouse import Warehouse
from footfall.sources.lake import AREA, EVENT_AREA, HOUR_COLUMNS

log = logging.getLogger(__name__)

_OBSERVATION_SCHEMA = (
    "crawl_date date, field_path string, names array<string>, kinds int, objects bigint, "
    "first_seen timestamp, last_seen timestamp"
)

# JSON value types. A set of types is stored as a bitmask with one bit per type.
_JSON_TYPES = ("bigint", "double", "boolean", "string", "struct", "array")
_NUMERIC_TYPE_MASK = 0b11

# Arrays are not traversed, so their elements are read as strings.
_COLUMN_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "array": ArrayType(StringType()),
}


def _type_bit(json_type: Column) -> Column:
    return coalesce(
        *[when(json_type == name, 1 << bit) for bit, name in enumerate(_JSON_TYPES)]
    )


def _resolve_field_type(type_mask: Column) -> Column:
    """Return the narrowest common type for a bitmask; incompatible types fall back to string."""
    single_type_cases = [
        when(type_mask == 1 << bit, name) for bit, name in enumerate(_JSON_TYPES)
    ]
    return coalesce(
        *single_type_cases,
        when(type_mask == _NUMERIC_TYPE_MASK, "double"),
        lit("string"),
    )


def _merge_observations(
    observations: DataFrame, keys: Iterable[str], object_count: Column
) -> DataFrame:
    return observations.groupBy(*keys, "field_path").agg(
        F.min("names").alias("names"),
        bit_or("kinds").alias("kinds"),
        object_count.alias("objects"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def discover_fields(objects: DataFrame) -> DataFrame:
    """Find the non-null fields per UTC date of `modified_at` in a single scan of the lake.

    Objects are counted by schema, and only one sample per group is flattened, level by level.
    The root objects are recorded with a null `field_path`.
    """
    schema_hash = md5(schema_of_variant("variant")).alias("shape")
    schema_samples = (
        with_variant(objects)
        .filter(col("variant").isNotNull())
        .groupBy(schema_hash, utc.date_of("modified_at").alias("crawl_date"))
        .agg(
            count("*").alias("objects"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
            parse_json(any_value("body")).alias("value"),
        )
        .withColumn("names", array().cast("array<string>"))
    )
    is_object = json_kind(col("value")) == "struct"
    levels = [materialize(schema_samples.filter(is_object))]
    has_nested = True
    while has_nested:
        members = explode(when(is_object, col("value").cast("map<string, variant>")))
        level = (
            levels[-1]
            .select("*", members.alias("name", "member"))
            .withColumn("names", array_append("names", col("name")))
            .withColumn("value", col("member"))
            .drop("name", "member")
        )
        level, metrics = materialize_with_metrics(level, nested=count_if(is_object))
        levels.append(level)
        has_nested = metrics["nested"] > 0

    fields = union_by_name(levels).withColumns(
        {
            "field_path": when(size("names") > 0, array_join("names", ".")),
            "kinds": _type_bit(json_kind(col("value"))),
        }
    )
    non_null_fields = fields.filter(col("kinds").isNotNull())
    per_schema = _merge_observations(
        non_null_fields, ["crawl_date", "shape"], F.max("objects")
    )
    return _merge_observations(per_schema, ["crawl_date"], F.sum("objects"))


def field_history(observations: DataFrame) -> DataFrame:
    """Return each field's type and schema change for every crawl date since it first appeared."""
    crawl_dates = string_array(collect_distinct_dates(observations, "crawl_date")).cast(
        "array<date>"
    )
    types_by_date = map_from_entries(collect_list(F.struct("crawl_date", "kinds")))
    window = Window.partitionBy("field_path").orderBy("crawl_date")
    was_present = lag("present").over(window)
    previous_type = lag("field_type").over(window)
    change = (
        when(previous_type.isNull(), "added")
        .when(previous_type != col("field_type"), "retyped")
        .when(was_present & ~col("present"), "missing")
        .when(~was_present & col("present"), "returned")
    )
    return (
        observations.filter(col("field_path").isNotNull())
        .groupBy("field_path")
        .agg(
            F.min("names").alias("names"),
            F.min("crawl_date").alias("added_on"),
            types_by_date.alias("by_date"),
        )
        .withColumn("crawl_date", explode(crawl_dates))
        .filter(col("crawl_date") >= col("added_on"))
        .withColumn("kinds", col("by_date")[col("crawl_date")])
        .withColumn("present", col("kinds").isNotNull())
        .withColumn("field_type", _resolve_field_type(bit_or("kinds").over(window)))
        .withColumn("change", change)
        .select("crawl_date", "field_path", "change", "field_type", "names", "added_on")
    )


def _build_table_schema(fields: Iterable[Row]) -> StructType:
    """Build a nested schema from field paths. If names differ only in case, keep the first."""
    children = defaultdict(dict)
    for field in fields:
        *parent, name = field.names
        if parent or name.lower() not in HOUR_COLUMNS:
            children[tuple(parent)].setdefault(name.lower(), field)

    def build_struct(path: tuple[str, ...]) -> StructType:
        struct = StructType()
        for field in children[path].values():
            names = tuple(field.names)
            nested_fields = field.field_type == "struct" and children[names]
            leaf_type = _COLUMN_TYPES.get(field.field_type, StringType())
            struct.add(names[-1], build_struct(names) if nested_fields else leaf_type)
        return struct

    return build_struct(())


class Crawler:
    """Maintains the external table `name` over a data lake and keeps its schema up to date."""

    def __init__(
        self, warehouse: Warehouse, lake_path: str, name: str = "raw_events"
    ) -> None:
        self.warehouse = warehouse
        lake = Folder(warehouse.spark, lake_path)
        event_area = f"{AREA}={EVENT_AREA}"
        self.lake_path = lake.path_of(event_area) if lake.has(event_area) else lake.path
        self.name = name
        self._sightings = CurrentTable(
            warehouse,
            f"{name}_sightings",
            _OBSERVATION_SCHEMA,
            {"year": year("crawl_date")},
        )

    def crawl(self, objects: DataFrame) -> None:
        """Crawl objects in date order, updating the table and logging schema changes per date.

        `objects` must cover the whole lake or complete days. Recrawling a day is idempotent.
        """
        observations = discover_fields(objects)
        last_crawled = ""
        if self._sightings.version:
            existing = self._sightings.read()
            last_crawled = max(
                collect_distinct_dates(existing, "crawl_date"), default=""
            )
            observations = _merge_observations(
                existing.unionByName(observations), ["crawl_date"], F.max("objects")
            )
        self._sightings.replace(observations)

        history = field_history(self._sightings.read())
        pending = history.filter(col("crawl_date").cast("string") >= last_crawled)
        fields_by_date = defaultdict(list)
        for field in pending.collect():
            fields_by_date[field.crawl_date].append(field)
        for crawl_date, fields in sorted(fields_by_date.items()):
            fields.sort(key=lambda field: (field.added_on, field.field_path))
            self._update_table(_build_table_schema(fields))
            for field in (field for field in fields if field.change):
                level = logging.WARNING if field.change == "missing" else logging.INFO
                log.log(
                    level,
                    "Crawl of %s: %s %s",
                    crawl_date,
                    field.field_path,
                    field.change,
                )
        if self.warehouse.is_registered(self.name, self.lake_path):
            self.warehouse.spark.catalog.recoverPartitions(
                self.warehouse.catalog_name(self.name)
            )

    def fields(self) -> DataFrame:
        """Return every discovered field with its type, object count and first/last seen times."""
        fields = _merge_observations(
            self._sightings.read().dropna(subset="field_path"), [], F.sum("objects")
        )
        field_type = _resolve_field_type(col("kinds")).alias("field_type")
        return fields.select(
            "field_path", field_type, "objects", "first_seen", "last_seen"
        )

    def changes(self) -> DataFrame:
        """Return the schema change log: fields added, retyped, missing or returned per date."""
        changed = field_history(self._sightings.read()).dropna(subset="change")
        return changed.select("crawl_date", "field_path", "change", "field_type")

    def _update_table(self, schema: StructType) -> None:
        """Create the table or evolve its schema, preserving properties, partitions and files."""
        warehouse = self.warehouse
        if not schema.fields:
            return
        if not warehouse.is_registered(self.name, self.lake_path):
            for column in HOUR_COLUMNS:
                schema.add(column, IntegerType())
            warehouse.create_external(
                self.name, self.lake_path, "json", schema, HOUR_COLUMNS
            )
            return
        current_schema = (
            warehouse.spark.table(warehouse.catalog_name(self.name))
            .drop(*HOUR_COLUMNS)
            .schema
        )
        if current_schema != schema[: len(current_schema)]:
            warehouse.retype_columns(self.name, schema)
        elif new_columns := schema[len(current_schema) :]:
            warehouse.alter(self.name, f"ADD COLUMNS ({new_columns.toDDL()})")
