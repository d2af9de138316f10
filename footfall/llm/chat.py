"""Format conversations as training text, with loss masks and escaping against marker injection."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
    zip_with,
)

from footfall.llm.reply_trees import best_paths


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `role_open`, the role, `role_close`, the text and `turn_close`.

    Roles and texts are escaped by inserting a backslash after the first character of each marker
    or `reserved` string, and after every backslash. Removing it restores the original text.
    The loss mask covers the texts of `trained_roles`, plus their `turn_close` if `train_on_close`
    is set.
    """

    role_open: str = "<|"
    role_close: str = "|>\n"
    turn_close: str = "</s>\n"
    reserved: Sequence[str] = ("<s>", "[INST]", "[/INST]")
    trained_roles: Sequence[str] = ("assistant",)
    train_on_close: bool = False

    def __post_init__(self) -> None:
        for control in self._controls():
            overlaps_itself = any(
                control.startswith(control[n:]) for n in range(1, len(control))
            )
            if len(control) < 2 or "\\" in control or overlaps_itself:
                raise ValueError(
                    f"The control string {control!r} cannot be escaped safely"
                )

    def _controls(self) -> list[str]:
        markers = [self.role_open, self.role_close, self.turn_close, *self.reserved]
        return [marker.strip() for marker in markers]

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes. Null becomes an empty string."""
        patterns = [
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self._controls()
        ]
        escape_pattern = "|".join([r"\\", *patterns])
        return regexp_replace(coalesce(text, lit("")), escape_pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def format_trees(self, messages: DataFrame, per_tree: int = 1) -> DataFrame:
        """Format one conversation for each path selected by `best_paths`.

        Returns `root_id`, `rank`, `leaf_id`, `path_score`, the `formatted` text, and `loss_spans`
        with zero-based `start` and `end` offsets in code points. Null roles and texts are treated
        as empty, extra columns are ignored, and empty input returns an empty DataFrame. See
        `best_paths` for how malformed messages are handled.
        """
        path_cols = ["root_id", "rank", "leaf_id", "path_score"]
        head = concat(
            lit(self.role_open), self.escape(col("role")), lit(self.role_close)
        )
        body = concat(self.escape(col("text")), lit(self.turn_close))
        running_window = Window.partitionBy("leaf_id").orderBy("position")
        excluded_length = 0 if self.train_on_close else len(self.turn_close)
        start = col("end") - length("body")
        end = col("end") - excluded_length
        span = struct(start.alias("start"), end.alias("end"))
        turn = struct("position", concat("head", "body").alias("turn"))
        turns = sort_array(collect_list(turn))
        spans = sort_array(
            collect_list(when(col("role").isin(*self.trained_roles), span))
        )
        return (
            best_paths(messages, per_tree)
            .select(
                *path_cols, "position", "role", head.alias("head"), body.alias("body")
            )
            .withColumn(
                "end", F.sum(length("head") + length("body")).over(running_window)
            )
            .groupBy(*path_cols)
            .agg(
                array_join(turns["turn"], "").alias("formatted"),
                spans.alias("loss_spans"),
            )
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the `role` and `text` of each turn."""
        markers = map(re.escape, [self.role_open, self.role_close, self.turn_close])
        turn_pattern = lit("(?s)" + "(.*?)".join(markers))
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""

        # Use a UDF because Spark's substring would rescan the text from the start for every span.
        @arrow_udf("string")
        def extract_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
            rows = ((text.as_py(), mask.as_py()) for text, mask in zip(texts, masks))
            extracted = [
                "".join(text[s["start"] : s["end"]] for s in mask)
                for text, mask in rows
            ]
            return pa.array(extracted, pa.string())

        return self.unescape(extract_spans(formatted, loss_spans))
