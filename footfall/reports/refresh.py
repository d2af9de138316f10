"""The job that publishes the seven standard reports as warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from footfall.functions import utc
from footfall.plans.transform import EVENTS
from footfall.reports import standard
from footfall.session import create_literal_df, run_concurrently
from footfall.sinks.current import CurrentTable
from footfall.sinks.warehouse import Warehouse


def refresh_reports(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Build each report from the event table, publish it as `report_<name>` and return row counts.

    The tables are partitioned by `as_of`, which defaults to today. Rerunning for a date overwrites
    only that date's partition.
    """
    as_of = as_of or utc.today()
    events = warehouse.read(EVENTS)
    reports = {
        "daily": standard.daily(events, as_of),
        "top_products": standard.top_products(events, as_of),
        "segments": standard.segments(events),
        "campaigns": standard.campaigns(events, as_of),
        "devices": standard.devices(events, as_of),
        "hourly": standard.hourly(events, as_of),
        "funnel": standard.funnel(events, as_of),
    }

    def publish_report(name: str) -> tuple[str, date, int]:
        report_df = reports[name].withColumn("as_of", lit(as_of))
        table = CurrentTable(warehouse, f"report_{name}", report_df.schema, "as_of")
        return name, as_of, table.replace(report_df, [f"as_of={as_of}"])

    schema = "report string, as_of date, published_rows bigint"
    return create_literal_df(
        warehouse.spark,
        run_concurrently(warehouse.spark, publish_report, reports),
        schema,
    )
