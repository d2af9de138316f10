"""Test column functions for timestamps, rounding and strict JSON parsing."""

from __future__ import annotations

import json
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col, isnotnull

from footfall.functions import utc
from footfall.functions.documents import (
    event_fields,
    event_json_fields,
    json_kind,
    location_fields,
    replace_line_breaks,
    with_json_document,
    with_json_documents,
    with_variant,
)
from footfall.functions.measures import percent, value_segment
from footfall.session import create_literal_df
from tests.support import at, records, to_tuples

# Deliberately invalid inputs: none is a single well-formed JSON object.
INVALID_JSON_OBJECTS = [
    *["", " ", "null", "17", '"text"', '""', "plain text", "[]", '[{"user_id": "u"}]'],
    *[
        '{"user_id": "u"',
        '{"user_id": "u"} x',
        '{"user_id": "u"}{}',
        "{},{}",
        "{},null",
        "{}]}",
    ],
    *[
        "{'user_id': 'u'}",
        '{"price": NaN}',
        '{"other": Infinity}',
        '{"price": 01}',
        '{"a": 1,}',
    ],
    *[
        '{"other": "line\nbreak"}',
        '{"user_id": "\\x"}',
        '{"other": [1 2]}',
        "{} // note",
    ],
    *[
        '{"event_id":"a"},null]} junk',
        '{"event_id":"b"},null],"z":[1',
        '{"event_id":"c"},null] x',
    ],
]


def make_bodies_df(spark, values):
    return create_literal_df(spark, [(value,) for value in values], "body string")


def test_iso_timestamp_parsing_is_strict(spark):
    expected = {
        "2024-03-01T09:30:00": at("2024-03-01T09:30"),
        "2024-03-01T09:30": at("2024-03-01T09:30"),
        "2024-03-01T09:30Z": at("2024-03-01T09:30"),
        "2024-03-01T09:30:00.25Z": at("2024-03-01T09:30:00.25"),
        "2024-03-01T09:30:00,123456789": at("2024-03-01T09:30:00.123456"),
        "2024-01-01T01:30:00+02:00": at("2023-12-31T23:30"),
        "2024-02-29T23:00:00-0530": at("2024-03-01T04:30"),
        "1969-12-31T23:59:59.999999": at("1969-12-31T23:59:59.999999"),
    }
    invalid = [
        "2024-02-30T10:00:00",
        "2024-03-01",
        "2024-03-01 09:30:00",
        "2024-3-1T9:30:00",
    ]
    invalid += [
        "2024-03-01T25:00:00",
        "2024-03-01T09:30:00\n",
        "2024-03-01T09:30:00 CET",
        "",
    ]
    expected.update(dict.fromkeys(invalid))
    parsed_df = make_bodies_df(spark, expected).select(
        "body", utc.parse_iso(col("body"))
    )
    assert dict(to_tuples(parsed_df)) == expected


def test_date_parts_use_utc_including_before_epoch(spark):
    timestamps = [
        at("1969-12-31T23:59:59.999999"),
        at("2024-03-04T00:00"),
        at("2024-03-03T23:10"),
    ]
    df = create_literal_df(spark, [(ts,) for ts in timestamps], "timestamp timestamp")
    parts_df = df.select(
        utc.date_of(), utc.hour_of(), utc.week_of(), utc.format_iso("timestamp")
    )
    assert to_tuples(parts_df) == [
        (date(1969, 12, 31), 23, date(1969, 12, 29), "1969-12-31T23:59:59.999999"),
        (date(2024, 3, 4), 0, date(2024, 3, 4), "2024-03-04T00:00:00.000000"),
        (date(2024, 3, 3), 23, date(2024, 2, 26), "2024-03-03T23:10:00.000000"),
    ]


def test_percent_rounds_the_exact_quotient(spark):
    pairs = [(part, whole) for whole in (0, 3, 160, 800, 20_000) for part in range(400)]
    df = create_literal_df(spark, pairs, "part long, whole long")
    for part, whole, result in df.select("*", percent("part", "whole")).collect():
        expected = whole and (Decimal(100 * part) / whole).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        assert result == (float(expected) if whole else None)


def test_value_segment_rounds_to_whole_cents(spark):
    expected = {
        999.9999999999: "High Value",
        999.99: "Medium Value",
        499.9999999999: "Medium Value",
        0.01: "Low Value",
        0.1 + 0.2 - 0.3: "Browser",
        -5.0: "Browser",
        None: "Browser",
    }
    df = create_literal_df(spark, [(value,) for value in expected], "value double")
    assert dict(df.select("value", value_segment("value")).collect()) == expected


def test_document_must_be_single_valid_json_object(spark):
    valid_objects = [
        "{}",
        ' \r\n{"a":\n[1, {"b": null}]}\t',
        '{"broken": "x", "framed": 1}',
    ]
    df = make_bodies_df(spark, [*valid_objects, *INVALID_JSON_OBJECTS])
    typed_df = with_json_document(df, event_json_fields()).filter(
        "document IS NOT NULL"
    )
    variant_df = with_variant(df).filter(json_kind(col("variant")) == "struct")
    assert [row.body for row in typed_df.select("body").collect()] == valid_objects
    assert [row.body for row in variant_df.select("body").collect()] == valid_objects


def test_json_validation_matches_python_for_random_suffixes(spark):
    def get_json_type(text: str) -> type | None:
        try:
            return type(json.loads(text))
        except ValueError:
            return None

    rng = random.Random(1)
    fragments = [
        ",null",
        ",{}",
        ",[{}]",
        "]",
        "}",
        "]}",
        ',"z":[1',
        ',"framed":[{}',
        " ",
        '"',
        "x",
    ]
    bodies = {
        rng.choice(["{}", "[{}]"]) + "".join(rng.choices(fragments, k=rng.randrange(5)))
        for _ in range(20_000)
    }
    parsed_df = with_variant(
        with_json_documents(with_json_document(make_bodies_df(spark, bodies), {}), {})
    )
    is_struct = json_kind(col("variant")).eqNullSafe("struct")
    result_df = parsed_df.select(
        "body", isnotnull("document"), is_struct, isnotnull("documents")
    )
    for body, *actual in to_tuples(result_df):
        assert actual == [get_json_type(body) is dict] * 2 + [
            get_json_type(body) is list
        ]


def test_batch_must_be_json_array_of_objects(spark):
    sizes = {"[]": 0, '[\n {"price": "x"},\n {}\n]': 2}
    sizes.update(
        dict.fromkeys(["", "{}", "[1]", "[null]", "[[]]", "[{}", "[{}] x", "[{}],[{}]"])
    )
    sizes['[{"event_id":"a"}],null]} junk'] = None
    parsed_df = with_json_documents(make_bodies_df(spark, sizes), event_json_fields())
    assert dict(parsed_df.select("body", array_size("documents")).collect()) == sizes


def test_type_mismatch_does_not_affect_other_fields(spark):
    body = """{"user_id": "first", "user_id": "l\\u00e4st",
        "event_id": 17, "category": [1, {"a": true}],
        "price": "9.99", "revenue": 1e2, "timestamp": 1709251200, "Device_Type": "mobile",
        "location": {"city": "old", "city": "new", "country": false}}"""
    df = make_bodies_df(spark, [body, '{"location": "here"}'])
    parsed_df = with_json_document(df, event_json_fields(location=True))
    populated_row, null_row = records(
        parsed_df.select(*event_fields(), *location_fields())
    )
    assert {
        name: value for name, value in populated_row.items() if value is not None
    } == {
        "event_id": "17",
        "user_id": "läst",
        "category": '[1,{"a":true}]',
        "revenue": 100.0,
        "city": "new",
        "country": "false",
    }
    assert set(null_row.values()) == {None}


_JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e9, 1e9)
    | st.text(max_size=6),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(max_size=3), inner),
    max_leaves=4,
)


@st.composite
def _json_bodies(draw) -> str:
    """Generate a serialized JSON object, corrupting one character about half of the time."""
    fields = {
        "user_id": draw(st.text(max_size=6)),
        "price": draw(_JSON_VALUES),
        "x": draw(_JSON_VALUES),
    }
    text = json.dumps(
        fields, indent=draw(st.sampled_from([None, 1])), ensure_ascii=False
    )
    index = draw(st.integers(0, len(text) - 1))
    replacement = draw(st.sampled_from(['"', "}", "]", ",", "\n", ""]))
    corrupted = text[:index] + replacement + text[index + 1 :]
    return draw(st.sampled_from([text, corrupted]))


def _parse_in_python(body: str) -> tuple:
    try:
        value = json.loads(body)
    except ValueError:
        return False, None
    price = value.get("price")
    return True, float(price) if type(price) in (int, float) else None


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(bodies=st.lists(_json_bodies(), min_size=25, max_size=25))
def test_json_parsing_matches_python_with_and_without_line_breaks(spark, bodies):
    df = make_bodies_df(spark, bodies)
    for input_df in (df, df.select(replace_line_breaks("body").alias("body"))):
        parsed_df = with_json_document(input_df, event_json_fields())
        result_df = parsed_df.select(
            col("document").isNotNull(), *event_fields(["price"])
        )
        assert to_tuples(result_df) == [_parse_in_python(body) for body in bodies]
