"""Validate staged product files, identified by `audit_id`, and load the accepted ones.

The three steps are idempotent: each commits once and skips files it has already processed, so a run
can be restarted after stopping at any point. A file must therefore be fully staged before
validation.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.joins import broadcast_if_small, join_to_lookup
from tallyhouse.operators.merge import filter_unloaded_rows
from tallyhouse.plans.quality.product_rules import (
    ACCEPT,
    ALLOWED_VALUES,
    MANDATORY,
    REJECT,
    RULES,
    ValidationRule,
    derive_file_decision,
)
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.store import TableStore

RULE_AUDIT = "rule_audit"
RULE_RESULTS = "rule_results"
DECISIONS = "file_decisions"
NOTICES = "file_notices"
PRODUCT_MART = "product_mart"
LOADED_FILES = "loaded_files"


@scratch_scope()
def run_rules(
    store: TableStore,
    stage: DataFrame,
    rules: Sequence[ValidationRule] = RULES,
    at: datetime | None = None,
) -> None:
    """Append findings to `rule_audit`, and a pass flag per file and rule to `rule_results`."""
    with store.commit() as commit:
        if store.has(RULE_RESULTS):
            stage = stage.join(
                _get_fully_validated_files(store, rules), "audit_id", "left_anti"
            )
        counts = _count_failures(stage, rules)
        counts = materialize(
            filter_unloaded_rows(store, RULE_RESULTS, counts, ["audit_id", "rule_id"])
        )
        is_failure = F.isnotnull("failing")
        findings = (
            counts.filter(is_failure)
            .withColumns(
                {
                    "message": _build_failure_message(rules),
                    "insert_date": timestamp_literal(at),
                }
            )
            .drop("failing", "records")
        )
        results = counts.groupBy("audit_id", "rule_id").agg(
            F.sum("records").alias("staged_rows"),
            F.count_distinct(F.when(is_failure, F.struct("rpt_id", "failing"))).alias(
                "findings"
            ),
        )
        commit.append(RULE_AUDIT, findings)
        commit.append(
            RULE_RESULTS, results.withColumn("passed", F.col("findings") == 0)
        )


def decide_files(store: TableStore) -> None:
    """Record a decision for each file checked by both rules, and notices for any findings."""
    with store.commit() as commit:
        results = filter_unloaded_rows(
            store, DECISIONS, store.read(RULE_RESULTS), ["audit_id"]
        )
        decisions = commit.append(DECISIONS, _build_decisions(results))
        flagged_files = decisions.filter(F.col("decision") != ACCEPT).select(
            "audit_id", "decision"
        )
        commit.append(
            NOTICES, join_to_lookup(store.read(RULE_AUDIT), flagged_files, "audit_id")
        )


def load_accepted(store: TableStore, stage: DataFrame) -> None:
    """Append all rows of each accepted file to the mart, flagging those accepted with a notice."""
    with store.commit() as commit:
        accepted_files = commit.append(
            LOADED_FILES,
            filter_unloaded_rows(
                store, LOADED_FILES, store.read(DECISIONS), ["audit_id"]
            )
            .filter(F.col("decision") != REJECT)
            .select("audit_id", (F.col("decision") != ACCEPT).alias("with_notice")),
        )
        commit.append(PRODUCT_MART, join_to_lookup(stage, accepted_files, "audit_id"))


def _get_fully_validated_files(
    store: TableStore, rules: Sequence[ValidationRule]
) -> DataFrame:
    results = store.read(RULE_RESULTS).filter(
        F.col("rule_id").isin([r.rule_id for r in rules])
    )
    validated_files = (
        results.groupBy("audit_id").count().filter(F.col("count") == len(rules))
    )
    return broadcast_if_small(materialize(validated_files.select("audit_id")))


def _count_failures(stage: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Count `records` per rule and distinct finding, evaluating all rules in a single scan.

    Passing records have a null `failing`, so partial aggregation reduces them to one count per file
    and rule before the shuffle.
    """
    result_structs = (
        F.struct(
            F.lit(rule.rule_id).cast("smallint").alias("rule_id"),
            rule.failing_columns().alias("failing"),
        )
        for rule in rules
    )
    return (
        stage.select("*", F.inline(F.array(*result_structs)))
        .groupBy(
            "audit_id",
            F.when(F.isnotnull("failing"), F.col("report_id")).alias("rpt_id"),
            "rule_id",
            "submitter_id",
            F.col("file_date").alias("biz_dt"),
            "failing",
        )
        .agg(F.count("*").alias("records"))
    )


def _build_decisions(results: DataFrame) -> DataFrame:
    def get_finding_count(rule: ValidationRule) -> Column:
        return F.max(F.when(F.col("rule_id") == rule.rule_id, F.col("findings")))

    return (
        results.groupBy("audit_id")
        .agg(
            F.max("staged_rows").alias("staged_rows"),
            get_finding_count(MANDATORY).alias("mandatory_findings"),
            get_finding_count(ALLOWED_VALUES).alias("value_findings"),
        )
        .dropna()
        .withColumn("all_pass", F.col("mandatory_findings") == 0)
        .withColumn("val_pass", F.col("value_findings") == 0)
        .withColumn(
            "decision", derive_file_decision(F.col("all_pass"), F.col("val_pass"))
        )
    )


def _build_failure_message(rules: Sequence[ValidationRule]) -> Column:
    """Return the rule's message followed by ` [name] ` for each failing column."""
    prefix = F.coalesce(
        *(F.when(F.col("rule_id") == r.rule_id, r.message) for r in rules)
    )
    return F.concat(prefix, F.regexp_replace("failing", "([^,]+),?", " [$1] "))
