"""Data quality job for exported batches, producing one validation result per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode_outer,
    inline,
    lit,
    struct,
    when,
)

from footfall.functions.documents import (
    event_fields,
    event_json_fields,
    is_given,
    json_kind,
    location_fields,
    with_json_documents,
)
from footfall.quality.rules import STANDARD_RULES, STANDARD_SUITE, UNREADABLE, Rule
from footfall.quality.suites import SuiteStore, try_parse_rule
from footfall.quality.validation import matching_rule_names
from footfall.schema import EVENT_COLUMNS
from footfall.sources.exports import read_exports

_CHECKED_COLUMNS = (*EVENT_COLUMNS, "location")
_SUITE_RESULT_SCHEMA = (
    "struct<suite_name string, events bigint, invalid_rules int, failed_rules int, "
    "passed_rules int, success boolean, failed_names string>"
)


def _explode_file_events(files: DataFrame, with_location: bool = False) -> DataFrame:
    """Explode files into typed events, keeping a placeholder row for each file with no events."""
    unparseable_columns = [
        when(is_given(name) & col(name).isNull(), name)
        for name, data_type in EVENT_COLUMNS.items()
        if data_type != "string"
    ]
    has_location = json_kind(col("document.location")).isNotNull()
    location = when(has_location, struct(*location_fields())).alias("location")
    return (
        with_json_documents(files, event_json_fields(location=with_location))
        .select(
            "file_name",
            col("documents").isNotNull().alias("is_readable"),
            explode_outer("documents").alias("document"),
        )
        .select("*", *event_fields(), *([location] if with_location else []))
        .withColumn(UNREADABLE, array_compact(array(*unparseable_columns)))
    )


def _rule_failed(rule: Rule, events: DataFrame) -> Column:
    return bool_or(col("document").isNotNull() & rule.broken(events))


def validate_files(
    files: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return event and rule counts and `success` per file. Malformed files fail with null counts."""
    events = _explode_file_events(files)
    failure_flags = [_rule_failed(rule, events) for rule in rules]
    metrics = {
        "events": count("document"),
        "evaluated_rules": lit(len(rules)),
        "failed_rules": sum(flag.cast("int") for flag in failure_flags),
        "failed_names": matching_rule_names(rules, failure_flags),
    }
    is_readable = col("is_readable")
    return (
        events.groupBy("file_name", is_readable)
        .agg(
            *[when(is_readable, metric).alias(name) for name, metric in metrics.items()]
        )
        .select(
            "file_name", *metrics, col("failed_rules").eqNullSafe(0).alias("success")
        )
    )


def validate_exports(
    spark: SparkSession,
    path: str,
    store: SuiteStore,
    suite_name: str = STANDARD_SUITE,
    rules: Sequence[Rule] | None = STANDARD_RULES,
) -> DataFrame:
    """Validate each exported file under `path` against a suite.

    `rules` are first saved as `suite_name`; pass None to use the existing suite. A single violation
    fails a rule. A file that is not a JSON array of objects fails with null counts.
    """
    if rules is not None:
        store.save(suite_name, rules)
    files = read_exports(spark, path)
    return validate_files(
        files, store.load(suite_name, _explode_file_events(files).schema)
    )


def validate_against_suites(
    path: str, store: SuiteStore, suite_names: Sequence[str]
) -> DataFrame:
    """Validate each exported file against the given saved suites in a single pass.

    A rule that cannot be applied is counted as invalid, logged as a warning, and fails its suite.
    `failed_names` lists the rules a file violates. An unknown suite raises FileNotFoundError.
    """
    events = _explode_file_events(read_exports(store.spark, path), True)
    suite_results = []
    flag_names = {}
    for suite_name in suite_names:
        parsed = [
            try_parse_rule(row, events.schema) for row in store.definitions(suite_name)
        ]
        rules = [
            rule
            for rule in parsed
            if rule and rule.column.split(".")[0] in _CHECKED_COLUMNS
        ]
        failure_flags = [
            col(flag_names.setdefault(rule, f"failed_{len(flag_names)}"))
            for rule in rules
        ]
        failed_rule_count = sum((flag.cast("int") for flag in failure_flags), lit(0))
        metrics = {
            "invalid_rules": lit(len(parsed) - len(rules)),
            "failed_rules": failed_rule_count,
            "passed_rules": len(rules) - failed_rule_count,
        }
        suite_results.append(
            struct(
                lit(suite_name).alias("suite_name"),
                "events",
                *[
                    when(col("is_readable"), metric).alias(n)
                    for n, metric in metrics.items()
                ],
                (col("is_readable") & (metrics["passed_rules"] == len(parsed))).alias(
                    "success"
                ),
                matching_rule_names(rules, failure_flags).alias("failed_names"),
            )
        )
    file_stats = events.groupBy("file_name", "is_readable").agg(
        when(col("is_readable"), count("document")).alias("events"),
        *[
            _rule_failed(rule, events).alias(column)
            for rule, column in flag_names.items()
        ],
    )
    return file_stats.select(
        "file_name",
        inline(array(*suite_results).cast(f"array<{_SUITE_RESULT_SCHEMA}>")),
    )
