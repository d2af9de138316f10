"""Validate events against rules in a single scan, regardless of the number of rules."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from footfall.functions import utc
from footfall.functions.measures import percent, safe_divide
from footfall.quality.rules import STANDARD_RULES, InSet, Rule
from footfall.session import materialize


def count_rule_violations(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count evaluated rows and violations per group and rule. `place` is the index in `rules`."""
    rule_counts = [
        struct(
            lit(index).alias("place"),
            lit(rule.name).alias("rule"),
            lit(rule.column).alias("column_name"),
            count_if(rule.applies(df)).alias("evaluated_rows"),
            count_if(rule.broken(df)).alias("unexpected_count"),
        )
        for index, rule in enumerate(rules)
    ]
    return (
        df.groupBy(*by)
        .agg(array(*rule_counts).alias("rules"))
        .select(*by, inline("rules"))
    )


def validate(df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """Return each rule's counts and success flag, along with the overall suite result."""
    results = count_rule_violations(df, rules).withColumn(
        "success", col("unexpected_count") == 0
    )
    suite_result = results.agg(
        sort_array(collect_list(struct("*"))).alias("results"),
        bool_and("success").alias("suite_success"),
    )
    return suite_result.select(inline("results"), "suite_success").drop("place")


def matching_rule_names(rules: Sequence[Rule], conditions: Sequence[Column]) -> Column:
    """Return the sorted, comma-separated names of the rules whose condition is true."""
    sorted_pairs = sorted(
        zip(rules, conditions, strict=True), key=lambda pair: pair[0].name
    )
    return concat_ws(
        ",", *[when(condition, rule.name) for rule, condition in sorted_pairs]
    )


def summarize(df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """Summarize a suite's results in one row that a scheduler can use to gate downstream tasks."""
    violations = [rule.broken(df) for rule in rules]
    failure_flags = [count_if(violation) > 0 for violation in violations]
    failed_rule_count = sum(flag.cast("int") for flag in failure_flags)
    return df.agg(
        (failed_rule_count == 0).alias("success"),
        lit(len(rules)).alias("evaluated_rules"),
        failed_rule_count.alias("failed_rules"),
        percent(len(rules) - failed_rule_count, lit(len(rules))).alias("success_pct"),
        matching_rule_names(rules, failure_flags).alias("failed_names"),
        count("*").alias("checked_rows"),
        count_if(reduce(operator.or_, violations)).alias("bad_rows"),
    )


def daily_trend(events: DataFrame, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """Compute each rule's failure rate per event date and over the previous seven days."""
    prior_week = (
        Window.partitionBy("rule").orderBy(unix_date("date")).rangeBetween(-7, -1)
    )
    evaluated = col("evaluated_rows")
    unexpected = col("unexpected_count")
    prior_pct = safe_divide(
        100 * F.sum(unexpected).over(prior_week), F.sum(evaluated).over(prior_week)
    )
    return count_rule_violations(
        events.withColumn("date", utc.date_of()), rules, by=["date"]
    ).select(
        "date",
        "rule",
        evaluated,
        unexpected,
        safe_divide(100 * unexpected, evaluated).alias("unexpected_pct"),
        when(col("date").isNotNull(), prior_pct).alias("prior_week_pct"),
    )


def unexpected_values(
    events: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """List values that violate `InSet` rules, with the allowed value each normalizes to, if any."""
    set_rules = [rule for rule in rules if isinstance(rule, InSet)]
    violations = [
        struct(
            lit(rule.column).alias("column_name"),
            when(rule.broken(events), col(rule.column)).alias("value"),
        )
        for rule in set_rules
    ]
    value_counts = materialize(
        events.select(inline(array(*violations)), "timestamp")
        .dropna(subset="value")
        .groupBy("column_name", "value")
        .agg(
            count("*").alias("row_count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    column_totals = value_counts.groupBy("column_name").agg(
        F.sum("row_count").alias("total")
    )
    corrections = [
        when(col("column_name") == rule.column, rule.meant(col("value")))
        for rule in set_rules
    ]
    return value_counts.join(broadcast(column_totals), "column_name").select(
        "column_name",
        "value",
        "row_count",
        safe_divide("row_count", "total").alias("share"),
        "first_seen",
        "last_seen",
        coalesce(*corrections).alias("repairs_to"),
    )
