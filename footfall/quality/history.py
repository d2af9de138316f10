"""History of validation results per delivery, with an HTML report."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from html import escape

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import col, lag, when

from footfall.functions import utc
from footfall.functions.measures import safe_divide
from footfall.quality.rules import STANDARD_RULES, Rule
from footfall.quality.validation import count_rule_violations
from footfall.sinks.current import CurrentTable
from footfall.sinks.folders import Folder
from footfall.sinks.tables import collect_distinct_dates, is_in_dates
from footfall.sinks.warehouse import Warehouse

VALIDATION_RESULTS = "validation_results"

_RESULT_SCHEMA = (
    "rule string, evaluated_rows bigint, unexpected_count bigint, delivery_date date"
)

_PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<head><meta charset="utf-8"><title>Data quality</title></head>
<body>
<h1>Data quality</h1>
<table>
{rows}
</table>
</body>
</html>
"""


def _format_status(result: Row | None) -> str:
    if result is None:
        return "not checked"
    if result.unexpected_count:
        return f"failed: {result.unexpected_count} of {result.evaluated_rows}"
    return "passed"


def _render_table_row(tag: str, cells: Iterable[str]) -> str:
    return (
        "<tr>" + "".join(f"<{tag}>{escape(text)}</{tag}>" for text in cells) + "</tr>"
    )


class ValidationHistory:
    """The warehouse's `validation_results` table, with one row per delivery date and rule."""

    def __init__(
        self, warehouse: Warehouse, rules: Sequence[Rule] = STANDARD_RULES
    ) -> None:
        self.warehouse = warehouse
        self.rules = rules
        self._results = CurrentTable(
            warehouse, VALIDATION_RESULTS, _RESULT_SCHEMA, "delivery_date"
        )

    def record(self, incoming_events: DataFrame) -> None:
        """Validate complete deliveries in a single pass, overwriting their previous results."""
        dated_events = incoming_events.withColumn(
            "delivery_date", utc.date_of("received_at")
        )
        self._results.replace(
            count_rule_violations(dated_events, self.rules, by=["delivery_date"])
        )

    def read(self) -> DataFrame:
        """Return all results. `change` flags a rule's status change since the previous delivery."""
        success = col("unexpected_count") == 0
        prev_success = lag(success).over(
            Window.partitionBy("rule").orderBy("delivery_date")
        )
        change = when(
            success != prev_success, when(success, "recovered").otherwise("broke")
        )
        return self._results.read().select(
            "delivery_date",
            "rule",
            "evaluated_rows",
            "unexpected_count",
            safe_divide(100 * col("unexpected_count"), "evaluated_rows").alias(
                "unexpected_pct"
            ),
            success.alias("success"),
            change.alias("change"),
        )

    def write_page(self, path: str, deliveries: int = 14) -> str:
        """Write a new HTML report of the latest results under `path` and return its file path."""
        days = collect_distinct_dates(self._results.read(), "delivery_date")[
            -deliveries:
        ]
        latest_df = self._results.read(is_in_dates(col("delivery_date"), days))
        results_by_key = {
            (str(row.delivery_date), row.rule): row for row in latest_df.collect()
        }
        html_rows = [_render_table_row("th", ["Rule", "Expectation", *days])]
        for rule in self.rules:
            statuses = [
                _format_status(results_by_key.get((day, rule.name))) for day in days
            ]
            html_rows.append(
                _render_table_row("td", [rule.name, rule.expectation, *statuses])
            )

        folder = Folder(self.warehouse.spark, path)
        file_name = f"quality-{datetime.now(UTC):%Y%m%d-%H%M%S-%f}.html"
        folder.write_text(file_name, _PAGE_TEMPLATE.format(rows="\n".join(html_rows)))
        return folder.path_of(file_name)
