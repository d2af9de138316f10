"""Command-line interface with one subcommand per job. Spark uses its standard configuration."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.compaction import compact_lake, summarize_compacted_dates
from footfall.plans.consolidation import consolidate_metrics
from footfall.plans.erasure import ErasableTables
from footfall.plans.etl import (
    RunReport,
    deliveries,
    load_deliveries,
    register_tables,
    run_etl,
)
from footfall.plans.gate import load_validated_exports
from footfall.plans.transform import SESSION_PRODUCTS
from footfall.plans.versions import MergedEvents
from footfall.quality.drift import drift_metrics
from footfall.quality.files import validate_against_suites, validate_exports
from footfall.quality.history import ValidationHistory
from footfall.quality.suites import SuiteStore
from footfall.reports.refresh import refresh_reports
from footfall.session import build_session, materialize
from footfall.sinks.jdbc import SqlWarehouse
from footfall.sinks.messages import DEFAULT_SHARDS, publish_events
from footfall.sinks.warehouse import Warehouse
from footfall.sources.catalog import Crawler
from footfall.sources.dataset import stream_parquet
from footfall.sources.lake import list_lake, read_lake, restore_lake, stream_lake
from footfall.sources.records import stream_records
from footfall.streaming import monitors, shoppers
from footfall.streaming.ingest import first_copies, land_records
from footfall.streaming.loading import LiveTables, load_continuously
from footfall.streaming.runner import StreamRunner
from footfall.streaming.streams import MAX_BATCH_RECORDS, EventStream

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], int | None]

discover_queries = (
    "sources plans sinks reports quality insights models streaming".split()
)

_STREAMING_JOBS = {
    "first_copies": first_copies,
    "hourly_kpis": monitors.hourly_kpis,
    "campaign_windows": monitors.campaign_windows,
    "quality_monitor": monitors.quality_monitor,
    "live_visits": shoppers.live_visits,
    "click_conversions": shoppers.click_conversions,
    "abandoned_carts": shoppers.abandoned_carts,
}


def ready_made_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"footfall.{package}.queries") for package in discover_queries
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(50, truncate=60)


def _print_report(report: RunReport) -> None:
    print(
        f"{report.inputs - report.rejected} inputs taken, {report.rejected} set aside"
    )
    for table, row_count in report.rows.items():
        print(f"{table}: {row_count} rows")


def _get_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _get_registered_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    """Return the warehouse after registering its three batch or streaming tables in the catalog."""
    warehouse = _get_warehouse(spark, args)
    if warehouse.folder.has(SESSION_PRODUCTS):
        warehouse.register(LiveTables(warehouse).events)
    else:
        register_tables(warehouse)
    return warehouse


def _build_event_stream(args: Arguments, topic_or_path: str) -> EventStream:
    options = dict(option.split("=", 1) for option in args.option)
    options["topic" if args.format == "kafka" else "path"] = topic_or_path
    return EventStream(args.format, options, args.batch_records, args.batch_records)


def _starting_position(text: str) -> datetime:
    ts = datetime.now(UTC) if text == "latest" else datetime.fromisoformat(text)
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest stream records into LANDING/lake and quarantine invalid records."""
    runner = StreamRunner(spark, args.landing, args.every)
    start_at = runner.starting_position(args.start_at)
    if args.format:
        records = _build_event_stream(args, args.records).records(spark, start_at)
    else:
        records = stream_records(spark, args.records, args.batch_files, start_at)
    land_records(
        records, runner, args.files_per_shard, compression=args.compression
    ).wait()


def restore(spark: SparkSession, args: Arguments) -> None:
    """Restore a Parquet archive of raw objects to hourly partitions under the new path LAKE."""
    restore_lake(spark.read.parquet(args.archive), args.lake)


def etl(spark: SparkSession, args: Arguments) -> None:
    """Load the lake's new files, also into the database that spark.footfall.export.url names."""
    warehouse = _get_warehouse(spark, args)
    export_to = SqlWarehouse.from_settings(spark)
    _print_report(run_etl(args.lake, warehouse, args.whole_files, export_to, args.day))


def admit(spark: SparkSession, args: Arguments) -> None:
    """Load new exported batches that pass the standard validation rules and reject the rest."""
    _print_report(load_validated_exports(args.exports, _get_warehouse(spark, args)))


def deliver(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load daily deliveries from a Parquet table."""
    for day in load_deliveries(
        spark.read.parquet(args.incoming), _get_warehouse(spark, args)
    ):
        print(f"Loaded the delivery of {day}")


def consolidate(spark: SparkSession, args: Arguments) -> None:
    """Merge the session and product rows appended by multiple loads."""
    _write_or_show(
        consolidate_metrics(_get_warehouse(spark, args)).orderBy("table_name", "date"),
        args,
    )


def merge(spark: SparkSession, args: Arguments) -> None:
    """Initialize from EVENTS and upsert new deliveries, keeping each event's latest version."""
    merged = MergedEvents(_get_warehouse(spark, args))
    merged.start_from(spark.read.parquet(args.events))
    for day, delivery in deliveries(spark.read.parquet(args.incoming)).items():
        merged.merge(delivery, day)
    _write_or_show(merged.read(), args)


def erase(spark: SparkSession, args: Arguments) -> int:
    """Erase USERS from a stored copy of ARCHIVE and EVENTS; exit with 1 if stale folders remain."""
    tables = ErasableTables(_get_warehouse(spark, args))
    if not tables.is_filled:
        tables.start_from(
            spark.read.parquet(args.archive), spark.read.parquet(args.events)
        )
    report = tables.erase(spark.read.parquet(args.users))
    _write_or_show(report.accounts.orderBy("place", "date"), args)
    for folder in report.leftovers:
        print(f"Still to be removed: {folder}")
    return 1 if report.leftovers else 0


def follow(spark: SparkSession, args: Arguments) -> None:
    """Stream lake files into the three warehouse tables and the export database, if configured."""
    objects = stream_lake(spark, args.lake, args.whole_files, args.batch_files)
    export_to = SqlWarehouse.from_settings(spark)
    load_continuously(
        objects, _get_warehouse(spark, args), args.every, export_to
    ).wait()


def watch(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates its table as Parquet files arrive in SOURCE."""
    schema = spark.read.parquet(args.source).schema
    stream_df = stream_parquet(spark, args.source, schema, args.batch_files)
    runner = StreamRunner(spark, args.folder, args.every, args.database)
    _write_or_show(_STREAMING_JOBS[args.live_job](stream_df, runner).wait(), args)


def reports(spark: SparkSession, args: Arguments) -> None:
    """Publish the seven standard reports."""
    _write_or_show(
        refresh_reports(_get_registered_warehouse(spark, args), args.as_of), args
    )


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL on the event, session and product tables."""
    _get_registered_warehouse(spark, args)
    _write_or_show(spark.sql(args.statement), args)


def check(spark: SparkSession, args: Arguments) -> int:
    """Validate exported batches against standard rules or saved suites; exit with 1 if any fail."""
    store = SuiteStore(spark, args.suites)
    if args.suite:
        results = materialize(validate_against_suites(args.exports, store, args.suite))
    else:
        results = materialize(validate_exports(spark, args.exports, store))
    _write_or_show(results.orderBy("success", "file_name"), args)
    return 0 if results.filter("NOT success").isEmpty() else 1


def validate(spark: SparkSession, args: Arguments) -> None:
    """Record each delivery's results for the standard rules and write an HTML report to PAGES."""
    history = ValidationHistory(_get_warehouse(spark, args))
    history.record(spark.read.parquet(args.incoming))
    print(history.write_page(args.pages))


def drift(spark: SparkSession, args: Arguments) -> None:
    """Measure data drift between a Parquet table of events and a baseline."""
    current = spark.read.parquet(args.events)
    baseline = spark.read.parquet(args.baseline)
    _write_or_show(drift_metrics(current, baseline), args)


def crawl(spark: SparkSession, args: Arguments) -> None:
    """Infer the schema of the lake and register it as the table raw_events."""
    crawler = Crawler(_get_warehouse(spark, args), args.lake)
    crawler.crawl(read_lake(spark, args.lake, args.whole_files))
    _write_or_show(crawler.fields().orderBy("field_path"), args)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the lake's new JSON files into a few Parquet files per day."""
    listing = list_lake(spark, args.lake)
    objects = read_lake(spark, args.lake, args.whole_files)
    events = compact_lake(objects, _get_warehouse(spark, args), listing)
    _write_or_show(summarize_compacted_dates(events.read()).orderBy("date"), args)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish events as JSON keyed by user, to a stream (with --format) or one folder per shard."""
    events = spark.read.parquet(args.events)
    if args.format:
        _build_event_stream(args, args.messages).publish(events, args.shards)
    else:
        print(
            f"Published {publish_events(events, args.messages, args.shards).count()} messages"
        )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query, such as report_daily, on a dataset."""
    _write_or_show(ready_made_queries()[args.name](spark, args.data_dir), args)


_ARGUMENTS = {
    "archive": {"help": "a Parquet table of object_key, modified_at and body"},
    "baseline": {"help": "the Parquet table of events to compare with"},
    "data_dir": {"help": "the folder of a data set"},
    "events": {"help": "a Parquet table of events"},
    "exports": {"help": "a JSON file, a folder of them, or a .parquet archive"},
    "folder": {"help": "the folder for the job's tables and checkpoint"},
    "incoming": {"help": "a Parquet table of events with received_at"},
    "lake": {"help": "the folder of the raw lake"},
    "landing": {"help": "the folder for the lake and the job's checkpoint"},
    "live_job": {
        "choices": list(_STREAMING_JOBS),
        "metavar": "job",
        "help": "%(choices)s",
    },
    "messages": {"help": "a new folder for the messages"},
    "name": {
        "choices": sorted(ready_made_queries()),
        "metavar": "name",
        "help": "%(choices)s",
    },
    "pages": {"help": "the folder for the HTML pages"},
    "records": {
        "help": "a Parquet file of stream records, or a folder that gains them"
    },
    "source": {"help": "stream records for the first two jobs, events for the others"},
    "statement": {"help": "a Spark SQL query"},
    "suites": {"help": "the folder of saved rule suites"},
    "users": {"help": "a Parquet table with the user_id of each user to erase"},
    "warehouse": {"help": "the folder of the warehouse"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the date to report on; default: today",
    },
    "--batch-files": {"type": int, "help": "the most input files in one batch"},
    "--batch-records": {
        "type": int,
        "default": MAX_BATCH_RECORDS,
        "help": "batch size with --format",
    },
    "--compression": {
        "default": "none",
        "help": "a codec for the lake's files, such as gzip",
    },
    "--database": {
        "default": "analytics",
        "help": "the catalog database; default: analytics",
    },
    "--day": {"type": date.fromisoformat, "help": "load only the folders of this date"},
    "--every": {"help": "keep running, at an interval such as '30 seconds'"},
    "--files-per-shard": {
        "type": int,
        "default": 1,
        "help": "files per hour, shard and batch",
    },
    "--format": {
        "help": "the stream's Spark format, such as kafka; its place is then a topic"
    },
    "--option": {
        "action": "append",
        "default": [],
        "help": "NAME=VALUE for that format",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--shards": {
        "type": int,
        "default": DEFAULT_SHARDS,
        "help": "the shards of the stream; default: 2",
    },
    "--start-at": {
        "type": _starting_position,
        "help": "'latest' or an ISO time of arrival",
    },
    "--suite": {
        "action": "append",
        "help": "the name of a saved suite; may be repeated",
    },
    "--whole-files": {
        "action": "store_true",
        "help": "each file is one event, not each line",
    },
}

_LAKE_FILE_ARGS = "--files-per-shard --compression"
_STREAM_ARGS = "--format --option --batch-records"

_COMMANDS: dict[Job, str] = {
    ingest: f"records landing --batch-files --start-at --every {_LAKE_FILE_ARGS} {_STREAM_ARGS}",
    restore: "archive lake",
    etl: "lake warehouse --database --day --whole-files",
    admit: "exports warehouse --database",
    deliver: "incoming warehouse --database",
    consolidate: "warehouse --database --output",
    merge: "events incoming warehouse --database --output",
    erase: "archive events users warehouse --database --output",
    follow: "lake warehouse --database --batch-files --every --whole-files",
    watch: "live_job source folder --database --batch-files --every --output",
    reports: "warehouse --database --as-of --output",
    sql: "warehouse statement --database --output",
    check: "exports suites --suite --output",
    validate: "incoming warehouse pages --database",
    drift: "events baseline --output",
    crawl: "lake warehouse --database --whole-files --output",
    compact: "lake warehouse --database --whole-files --output",
    publish: f"events messages --shards {_STREAM_ARGS}",
    query: "name data_dir --output",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse the arguments, run the selected job and return its exit code."""
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    return args.job(spark or build_session(), args) or 0
