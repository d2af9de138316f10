"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.session import create_literal_df

# Names that the operators use for their own temporary columns.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "doc",
    "rank",
    "size",
    "name",
    "row",
    "words",
    "a.b c",
]

# Null, empty and blank texts, null ids, a duplicate row, and one id with two texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (None, "a text without any id at all"),
    (None, None),
    (903, "this very row comes two times over"),
    (903, "this very row comes two times over"),
    (904, "one id and its first text"),
    (904, "the same id with another text entirely"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return create_literal_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each conflicting name, with that name as its value."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def conflicting_columns_are_intact(df: DataFrame) -> bool:
    """Return whether `df` is non-empty and retains the values from `with_conflicting_columns`."""
    rows = df.collect()
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in Python."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
        )
    )
