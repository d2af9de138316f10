"""Load exported batches through a quality gate that accepts or rejects each file as a whole."""

from __future__ import annotations

import logging

from pyspark.sql.functions import col, count, count_if

from footfall.operators.joins import join_on
from footfall.plans.etl import (
    LOAD_LOG,
    RunReport,
    append_batch,
    next_load_id,
    stopped_loads,
)
from footfall.quality.files import validate_files
from footfall.session import materialize
from footfall.sinks.warehouse import Warehouse
from footfall.sources.exports import parse_export_events, read_exports

log = logging.getLogger(__name__)

CHECKED_EXPORTS = "checked_exports"


def load_validated_exports(location: str, warehouse: Warehouse) -> RunReport:
    """Validate the new files at `location` against the standard rules and load those that pass.

    Results are written to `checked_exports` before any rows are loaded. A rejected file is recorded
    with its failed rules, or nulls if it is unreadable. Each file is validated and loaded only once.
    """
    files = read_exports(warehouse.spark, location)
    validation_log = warehouse.table(
        CHECKED_EXPORTS, schema=validate_files(files).schema
    )
    pending_load_ids = stopped_loads(
        validation_log, warehouse.table(LOAD_LOG), files.select("file_name")
    )
    new_files = join_on(
        files, validation_log.read().select("file_name"), ["file_name"], "anti"
    )
    if not (results := materialize(validate_files(new_files))).isEmpty():
        pending_load_ids.append(next_load_id(validation_log, "exports"))
        validation_log.append(results, pending_load_ids[-1])

    report = RunReport()
    for load_id in pending_load_ids:
        results = validation_log.read_load(load_id)
        valid_files = files.join(results.filter("success"), "file_name", "semi")
        counts = results.agg(count("*"), count_if(~col("success"))).first()
        report.add(
            load_id,
            *counts,
            append_batch(parse_export_events(valid_files), warehouse, load_id),
        )
    if report.rejected:
        log.warning(
            "%d of %d files are held; see %s",
            report.rejected,
            report.inputs,
            validation_log.path,
        )
    return report
