"""Strict parsing of JSON documents and their event fields.

Spark's JSON reader is too lenient for raw events: it ignores text after the first value, coerces
some quoted strings to numbers, and cannot distinguish a type mismatch from a malformed document.
This module first parses fields into types that accept any JSON value, so only syntax errors
invalidate a document, and then casts each field individually.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    explode,
    forall,
    from_json,
    get,
    left,
    lit,
    replace,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

from footfall.functions import utc
from footfall.schema import EVENT_COLUMNS, EVENT_FIELDS, LOCATION_FIELDS

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Marks the JSON wrapper around each input. It is random so that input cannot forge its end.
_SENTINEL = f"seal_{secrets.token_hex(12)}"


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so later filters and projections do not re-evaluate it."""
    return explode(array(expr))


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make variants keep the last value of a duplicate key, matching the typed JSON reader."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def event_json_fields(
    fields: Iterable[str] = EVENT_FIELDS, location: bool = False
) -> dict[str, str]:
    """Map the given event fields to Spark types that accept any JSON value."""
    schema = {
        name: "variant" if EVENT_COLUMNS[name] == "double" else "string"
        for name in fields
    }
    return {**schema, "location": "variant"} if location else schema


def _with_parsed_json(
    df: DataFrame,
    json_col: str,
    schema: Mapping[str, str],
    output_col: str,
    is_array: bool = False,
) -> DataFrame:
    """Parse a single JSON object, or array of objects, into `output_col`; null for other input.

    The input is wrapped as the first of two array elements, forcing the parser to consume it all.
    """
    allow_duplicate_json_keys(df.sparkSession)
    fields = ", ".join(
        f"`{key}`: {dtype}" for key, dtype in {**schema, _SENTINEL: "boolean"}.items()
    )
    value_type = f"struct<{fields}>"
    end_marker = f'{{"{_SENTINEL}":true}}'
    values = col(output_col)[_SENTINEL]
    last = get(values, 1)
    if is_array:
        value_type = f"array<{value_type}>"
        end_marker = f"[{end_marker}]"
        last = get(last, 0)
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), col(json_col), lit(f",{end_marker}]}}"))
    parsed = from_json(
        wrapped, f"{_SENTINEL} array<{value_type}>, broken string", _STRICT_JSON_OPTIONS
    )
    is_valid = (
        col(output_col)["broken"].isNull() & (size(values) == 2) & last[_SENTINEL]
    )
    parsed_df = df.withColumn(output_col, evaluate_once(parsed))
    return parsed_df.withColumn(output_col, when(is_valid, get(values, 0)))


def with_json_document(
    df: DataFrame, schema: Mapping[str, str], json_col: str = "body"
) -> DataFrame:
    """Parse `json_col` into a `document` struct; null unless it is a single valid JSON object."""
    return _with_parsed_json(df, json_col, schema, "document")


def with_json_documents(
    df: DataFrame, schema: Mapping[str, str], json_col: str = "body"
) -> DataFrame:
    """Parse `json_col` into `documents`; null unless it is a single JSON array of objects."""
    parsed_df = _with_parsed_json(df, json_col, schema, "documents", is_array=True)
    only_objects = forall("documents", lambda element: element.isNotNull())
    return parsed_df.withColumn("documents", when(only_objects, col("documents")))


def json_kind(value: Column) -> Column:
    """Return a variant's type: bigint, double, boolean, string, struct or array; null for null."""
    type_prefix = left(schema_of_variant(value), lit(3))
    type_names = {
        "BIG": "bigint",
        "DEC": "double",
        "DOU": "double",
        "BOO": "boolean",
        "STR": "string",
        "OBJ": "struct",
        "ARR": "array",
    }
    return create_map(*[lit(item) for pair in type_names.items() for item in pair])[
        type_prefix
    ]


def event_field(name: str) -> Column:
    """Extract a typed event field from `document`, returning null on a type mismatch."""
    field = col("document")[name]
    if EVENT_COLUMNS[name] == "timestamp":
        return utc.parse_iso(field)
    if EVENT_COLUMNS[name] == "double":
        return when(json_kind(field).isin("bigint", "double"), field.try_cast("double"))
    return field


def is_given(name: str) -> Column:
    """Check whether `document` has a non-null value for an event field, even an unparseable one."""
    field = col("document")[name]
    return (json_kind(field) if EVENT_COLUMNS[name] == "double" else field).isNotNull()


def event_fields(names: Iterable[str] = EVENT_FIELDS) -> list[Column]:
    """Extract typed event fields from `document`, each aliased to its field name."""
    return [event_field(name).alias(name) for name in names]


def location_fields() -> list[Column]:
    """Extract the fields of `document.location`; null if it is missing or not an object."""
    location = col("document")["location"]
    return [
        try_variant_get(location, f"$.{name}", "string").alias(name)
        for name in LOCATION_FIELDS
    ]


def replace_line_breaks(text: Column | str) -> Column:
    """Replace line breaks with tabs.

    JSON treats both as whitespace between tokens and as errors inside strings, so valid documents
    keep their value and malformed documents stay malformed.
    """
    return replace(replace(text, lit("\n"), lit("\t")), lit("\r"), lit("\t"))


def with_variant(df: DataFrame, json_col: str = "body") -> DataFrame:
    """Parse `json_col` into a schemaless `variant` column; null unless it is one JSON value."""
    allow_duplicate_json_keys(df.sparkSession)
    parsed = try_parse_json(concat(lit("["), col(json_col), lit(f',"{_SENTINEL}"]')))
    is_valid = try_variant_get("variant", "$[1]", "string") == _SENTINEL
    value = when(is_valid, try_variant_get("variant", "$[0]", "variant"))
    return df.withColumn("variant", evaluate_once(parsed)).withColumn("variant", value)
