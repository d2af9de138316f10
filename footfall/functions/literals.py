"""Array literals, each sent to the JVM as a single JSON string regardless of length."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of doubles, such as model weights."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def string_array(values: Iterable[str | None]) -> Column:
    """Build an array literal of strings."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
