"""Loader for the reference SQL statements that define each query's expected result.

Each package stores them in its `sql` directory. They are written for DuckDB over views named after
the dataset tables, so that a second engine can validate the Spark results. A statement can include
another with `{{package/name}}`.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def statement(package: str, name: str) -> str:
    """Return the contents of `footfall/<package>/sql/<name>.sql` with all includes expanded."""
    sql = (Path(__file__).parent / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return _INCLUDE_PATTERN.sub(lambda match: "\n" + statement(*match.groups()), sql)
