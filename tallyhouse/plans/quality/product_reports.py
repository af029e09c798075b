"""Validation summaries for staged product records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.reshape import to_long
from tallyhouse.plans.quality.product_rules import (
    ALLOWED_VALUES,
    MANDATORY,
    RULES,
    ValidationRule,
    derive_file_decision,
)

_ALL_ROWS_RULE = "all_rows"


def compute_running_decisions(stage: DataFrame) -> DataFrame:
    """Compute each file's decision from the records seen so far. Supports streaming input."""
    return (
        stage.select(
            "audit_id",
            MANDATORY.is_broken().alias("is_missing"),
            ALLOWED_VALUES.is_broken().alias("is_invalid"),
        )
        .groupBy("audit_id")
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_if("is_missing").alias("missing_rows"),
            F.count_if("is_invalid").alias("invalid_rows"),
        )
        .withColumn(
            "decision",
            derive_file_decision(
                F.col("missing_rows") == 0, F.col("invalid_rows") == 0
            ),
        )
    )


def profile_failures(
    stage: DataFrame, rules: Sequence[ValidationRule] = RULES
) -> DataFrame:
    """Compute failing row and file counts and failure rates by submitter, month, rule and column.

    Every record is also counted under a placeholder rule, so the same scan yields the rate
    denominators. Each window partition has at most one row per rule and column.
    """
    group_keys = ["submitter_id", "month_start"]
    counts = (
        stage.select(
            "submitter_id",
            month_start("file_date").alias("month_start"),
            "audit_id",
            *(rule.failing_columns().alias(rule.name) for rule in rules),
        )
        .groupBy(*group_keys, "audit_id", *(rule.name for rule in rules))
        .agg(F.count("*").alias("records"))
    )
    failures_by_rule = {
        _ALL_ROWS_RULE: F.lit(_ALL_ROWS_RULE),
        **{rule.name: F.col(rule.name) for rule in rules},
    }
    is_total = F.col("rule_name") == _ALL_ROWS_RULE
    total_rows = F.max(F.when(is_total, F.col("failing_rows"))).over(
        Window.partitionBy(*group_keys)
    )
    return (
        to_long(
            counts,
            [*group_keys, "audit_id", "records"],
            failures_by_rule,
            "rule_name",
            "failing",
        )
        .withColumn("column_name", F.explode(F.split("failing", ",")))
        .groupBy(*group_keys, "rule_name", "column_name")
        .agg(
            F.sum("records").alias("failing_rows"),
            F.count_distinct("audit_id").alias("failing_files"),
        )
        .withColumn("failure_rate", F.col("failing_rows") / total_rows)
        .filter(~is_total)
    )
