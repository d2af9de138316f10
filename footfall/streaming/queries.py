"""Queries that run the streaming jobs in scratch space until the dataset tables are consumed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from footfall.plans.transform import EVENTS, METRIC_TABLES, PRODUCT_METRICS
from footfall.session import materialize, new_scratch_path, spread
from footfall.sinks.jdbc import SqlWarehouse, resolve_warehouse
from footfall.sinks.tables import collect_distinct_dates
from footfall.sinks.warehouse import Warehouse
from footfall.sources.dataset import (
    AS_OF,
    read_table,
    store_events,
    stream_table,
    table_path,
)
from footfall.streaming import monitors, shoppers
from footfall.streaming.streams import EventStream
