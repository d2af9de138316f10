"""Rule suites stored in tables that teams can edit, with one row per rule."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import bool_and, broadcast, col, when
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from footfall.operators.joins import union_by_name
from footfall.quality.rules import InRange, InSet, NotNull, Rule, column_types
from footfall.quality.validation import count_rule_violations
from footfall.session import create_literal_df
from footfall.sinks.tables import Table

log = logging.getLogger(__name__)

DEFINITION_SCHEMA = (
    "rule_id bigint, suite_name string, rule_kind string, column_name string, "
    "value_set array<string>, min_value string, max_value string"
)

# All definitions compile into a single query, so cap their number to keep the plan manageable.
MAX_DEFINITIONS = 10_000

_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _parse_bound(text: str | None, column_type: DataType) -> float | datetime | None:
    if text is None:
        return None
    if isinstance(column_type, TimestampType):
        timestamp = datetime.fromisoformat(text.strip())
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if not _NUMBER_PATTERN.fullmatch(text.strip()):
        raise ValueError(f"the bound {text!r} is not a number")
    return float(text)


def parse_rule(definition: Row, schema: StructType) -> Rule:
    """Parse a definition row into a rule, raising ValueError if it is invalid for `schema`."""
    kind = definition.rule_kind
    column = definition.column_name
    column_type = column_types(schema).get(column)
    if column_type is None:
        raise ValueError(f"there is no column {column!r}")
    if kind == "not_null":
        return NotNull(column)
    if kind == "in_set":
        if not isinstance(column_type, StringType) or definition.value_set is None:
            raise ValueError("in_set needs a text column and a value_set")
        return InSet(
            column, tuple(value for value in definition.value_set if value is not None)
        )
    if kind == "between":
        bounds = (definition.min_value, definition.max_value)
        if not isinstance(column_type, (NumericType, TimestampType)) or bounds == (
            None,
            None,
        ):
            raise ValueError("between needs a number or timestamp column and a bound")
        return InRange(column, *(_parse_bound(text, column_type) for text in bounds))
    raise ValueError(f"there is no rule kind {kind!r}")


def _serialize_rule(rule: Rule) -> tuple:
    """Serialize a rule as (rule_kind, column_name, value_set, min_value, max_value)."""
    if isinstance(rule, InSet):
        return "in_set", rule.column, list(rule.values), None, None
    if isinstance(rule, InRange):
        bounds = [
            None if bound is None else str(bound)
            for bound in (rule.lowest, rule.highest)
        ]
        return "between", rule.column, None, *bounds
    return "not_null", rule.column, None, None, None


def _read_definitions(definitions: DataFrame) -> list[Row]:
    rows = definitions.take(MAX_DEFINITIONS + 1)
    if len(rows) > MAX_DEFINITIONS:
        raise ValueError(
            f"More than {MAX_DEFINITIONS} rules; check the suites one at a time"
        )
    return sorted(rows, key=lambda row: row.rule_id)


class SuiteStore:
    """Versioned storage for named rule suites under a base path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/suite-{quote(name, safe='')}")

    def save(self, name: str, rules: Sequence[Rule]) -> None:
        """Save a suite, superseding any previous version with the same name."""
        rows = [
            (rule_id, name, *_serialize_rule(rule))
            for rule_id, rule in enumerate(rules, start=1)
        ]
        self.save_definitions(create_literal_df(self.spark, rows, DEFINITION_SCHEMA))

    def save_definitions(self, definitions: DataFrame) -> list[str]:
        """Save a new version of each suite in `definitions` and return the suite names."""
        rows = _read_definitions(
            definitions.select(*StructType.fromDDL(DEFINITION_SCHEMA).names)
        )
        suite_names = sorted({row.suite_name for row in rows})
        for name in suite_names:
            suite_rows = [row for row in rows if row.suite_name == name]
            table = self._table(name)
            version = f"version-{len(table.load_ids()) + 1:06d}"
            table.append(
                create_literal_df(self.spark, suite_rows, DEFINITION_SCHEMA).coalesce(
                    1
                ),
                version,
            )
        return suite_names

    def definitions(self, name: str) -> list[Row]:
        """Return the rule definitions from the latest version of a suite."""
        if not (versions := self._table(name).load_ids()):
            raise FileNotFoundError(f"No suite named {name!r} is saved in {self.path}")
        return _read_definitions(self._table(name).read_load(versions[-1]))

    def load(self, name: str, schema: StructType) -> list[Rule]:
        """Load a saved suite and parse its rules against `schema`."""
        return [parse_rule(row, schema) for row in self.definitions(name)]


def try_parse_rule(definition: Row, schema: StructType) -> Rule | None:
    """Parse a definition row into a rule, or log a warning and return None if it is invalid."""
    try:
        return parse_rule(definition, schema)
    except ValueError as error:
        rule_id = definition.rule_id
        suite_name = definition.suite_name
        log.warning("Rule %d of suite %s is invalid: %s", rule_id, suite_name, error)
        return None


def validate_stored_suites(events: DataFrame, definitions: DataFrame) -> DataFrame:
    """Validate events in a single pass, marking each defined rule as passed, failed or invalid.

    An invalid definition is reported and fails its suite, but does not abort the run.
    """
    valid_rows, invalid_rows, rules = [], [], []
    for row in _read_definitions(definitions):
        if rule := try_parse_rule(row, events.schema):
            rules.append(rule)
            valid_rows.append((row.rule_id, row.suite_name, len(valid_rows)))
        else:
            invalid_rows.append((row.rule_id, row.suite_name, "invalid", None, None))

    spark = events.sparkSession
    key_schema = "rule_id bigint, suite_name string"
    metrics_schema = "status string, evaluated_rows bigint, unexpected_count bigint"
    results = create_literal_df(spark, invalid_rows, f"{key_schema}, {metrics_schema}")
    if rules:
        status = when(col("unexpected_count") == 0, "passed").otherwise("failed")
        rule_lookup = broadcast(
            create_literal_df(spark, valid_rows, f"{key_schema}, place int")
        )
        evaluated = (
            count_rule_violations(events, rules)
            .join(rule_lookup, "place")
            .withColumn("status", status)
        )
        results = union_by_name([results, evaluated.select(*results.columns)])
    all_passed = bool_and(col("status") == "passed").over(
        Window.partitionBy("suite_name")
    )
    return results.withColumn("suite_success", all_passed)
