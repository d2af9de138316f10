"""Data quality rules. Each defines two row predicates: whether it applies and whether it fails."""

from __future__ import annotations

import string
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, translate, trim, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from footfall.functions.measures import nan_to_null
from footfall.schema import DEVICE_TYPES, EVENT_TYPES

# Optional array column listing the fields that were present in the raw text but failed to parse.
UNREADABLE = "unreadable"


def column_types(schema: StructType, prefix: str = "") -> dict[str, DataType]:
    """Map each column name, and each nested struct field's dotted path, to its data type."""
    types = {}
    for field in schema:
        types[prefix + field.name] = field.dataType
        if isinstance(field.dataType, StructType):
            types.update(column_types(field.dataType, f"{prefix}{field.name}."))
    return types


def nan_as_null(df: DataFrame, column: str) -> Column:
    """Return the column with NaN replaced by null, so rules and profiles treat it as missing."""
    is_float = isinstance(column_types(df.schema)[column], (DoubleType, FloatType))
    return nan_to_null(column) if is_float else col(column)


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for single-column expectations. Missing values are skipped by default."""

    column: str
    suffix: ClassVar[str]

    @property
    def name(self) -> str:
        """The rule name shown in validation results."""
        return f"{self.column}_{self.suffix}"

    @property
    @abstractmethod
    def expectation(self) -> str:
        """A human-readable description of the rule."""

    @abstractmethod
    def accepts(self, value: Column) -> Column:
        """Return a predicate matching values that satisfy the rule."""

    def has_value(self, df: DataFrame) -> Column:
        """Return a predicate matching rows where the column has a value, even an unparseable one."""
        is_not_null = nan_as_null(df, self.column).isNotNull()
        if UNREADABLE in df.columns:
            return is_not_null | array_contains(UNREADABLE, self.column)
        return is_not_null

    def applies(self, df: DataFrame) -> Column:
        """Return a predicate matching rows that the rule evaluates."""
        return self.has_value(df)

    def broken(self, df: DataFrame) -> Column:
        """Return a predicate that is true for rows that violate the rule and false otherwise."""
        is_valid = self.accepts(nan_as_null(df, self.column)).eqNullSafe(True)
        return self.applies(df) & ~is_valid


@dataclass(frozen=True)
class NotNull(Rule):
    """Require a value in every row."""

    suffix = "not_null"

    @property
    def expectation(self) -> str:
        return f"{self.column} always has a value"

    def accepts(self, value: Column) -> Column:
        return value.isNotNull()

    def applies(self, df: DataFrame) -> Column:
        return lit(True)

    def broken(self, df: DataFrame) -> Column:
        return ~self.has_value(df)


@dataclass(frozen=True)
class InSet(Rule):
    """Require a string to exactly match one of `values`."""

    values: tuple[str, ...]
    suffix = "in_set"

    @property
    def expectation(self) -> str:
        return f"{self.column} is one of: {', '.join(self.values)}"

    def accepts(self, value: Column) -> Column:
        return value.isin(list(self.values))

    def meant(self, value: Column) -> Column:
        """Trim spaces and lowercase ASCII letters; return the result if allowed, otherwise null."""
        normalized = translate(
            trim(value), string.ascii_uppercase, string.ascii_lowercase
        )
        return when(self.accepts(normalized), normalized)


@dataclass(frozen=True)
class InRange(Rule):
    """Require a number or timestamp from `lowest` to `highest`, inclusive. None means unbounded."""

    lowest: float | datetime | None = None
    highest: float | datetime | None = None
    suffix = "in_range"

    @property
    def expectation(self) -> str:
        bounds = {"at least": self.lowest, "at most": self.highest}
        limits = [
            f"{label} {bound}" for label, bound in bounds.items() if bound is not None
        ]
        return f"{self.column} is {' and '.join(limits) or 'readable'}"

    def accepts(self, value: Column) -> Column:
        is_valid = value.isNotNull()
        if self.lowest is not None:
            is_valid &= value >= lit(self.lowest)
        if self.highest is not None:
            is_valid &= value <= lit(self.highest)
        return is_valid


# Sanity bounds for events: no product costs more, and no events were tracked before this date.
MAX_PRICE = 10_000
MIN_EVENT_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)

STANDARD_SUITE = "standard"
STANDARD_RULES = (
    NotNull("event_id"),
    NotNull("user_id"),
    NotNull("timestamp"),
    InSet("event_type", EVENT_TYPES),
    InSet("device_type", DEVICE_TYPES),
    InRange("price", 0, MAX_PRICE),
    InRange("revenue", 0),
    InRange("timestamp", MIN_EVENT_TIMESTAMP),
)
