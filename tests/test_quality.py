"""Tests for record-level product validation and generic column rules."""

import json

import pytest

from tallyhouse.plans.quality import column_rules, jobs, product_load
from tallyhouse.plans.quality.product_rules import MANDATORY
from tests.awkward_tables import VALID_PRODUCT
from tests.support import create_input_df, collect_sorted_rows, write_tables

INVALID_FIELDS_BY_FILE = {
    1: {},
    2: {"spot_period": "y"},
    3: {"uic": " ", "currency": None},
}
RECORDS = [
    {**VALID_PRODUCT, "audit_id": audit_id, **overrides}
    for audit_id, invalid_fields in INVALID_FIELDS_BY_FILE.items()
    for overrides in ({}, invalid_fields)
]


def test_interrupted_load_resumes_without_duplicates(spark, store, tmp_path):
    product_load.run_rules(
        store, create_input_df(spark, "product_stage", RECORDS[2:]), [MANDATORY]
    )
    product_load.decide_files(store)
    assert store.read(product_load.DECISIONS).isEmpty()
    input_dir = write_tables(tmp_path / "data", product_stage=RECORDS)
    for _ in range(2):
        mart_df = jobs.product_validated_load(spark, input_dir, store.root)

    assert (
        collect_sorted_rows(mart_df, "audit_id", "with_notice")
        == [(1, False)] * 2 + [(2, True)] * 2
    )
    assert len(store.read(product_load.PRODUCT_MART).columns) == 45
    failed_df = store.read(product_load.RULE_RESULTS).filter("NOT passed")
    audit_df = store.read(product_load.RULE_AUDIT).filter("insert_date IS NOT NULL")
    for df in (failed_df, audit_df):
        assert collect_sorted_rows(df, "audit_id", "rule_id") == [(2, 2), (3, 1)]
    notices = collect_sorted_rows(
        store.read(product_load.NOTICES), "decision", "message"
    )
    assert [(decision, message.split(" - ")[1]) for decision, message in notices] == [
        ("accept_with_notice", " [spot_period] "),
        ("reject", " [currency]  [uic] "),
    ]


def test_invalid_column_rule_does_not_block_other_rules(spark):
    df = spark.sql(
        """SELECT * FROM VALUES ("it's, ok", 1), ('other', NULL) AS t(`a.b`, n)"""
    )
    rules = [
        {"ColumnName": "a.b", "ValidValues": "'it''s, ok', 'x'"},
        {"ColumnName": "n", "ExpectedDataType": "INT", "ValidValues": "01"},
        {"ColumnName": "n", "ValidValues": "1) OR (1=1"},
        "no object",
    ]
    failed_df = column_rules.failed_rules(df, json.dumps(rules))
    assert collect_sorted_rows(failed_df, "column_name", "error_message") == [
        (None, column_rules.INVALID_RULE),
        ("n", column_rules.INVALID_RULE),
        ("n", column_rules.VALUES_DO_NOT_MATCH),
    ]
    invalid_counts_df = column_rules.count_invalid_values(df, json.dumps(rules[:1]))
    assert collect_sorted_rows(invalid_counts_df) == [("a.b", 2, 1, 1, "other", False)]


@pytest.mark.parametrize(
    "check", [column_rules.failed_rules, column_rules.count_invalid_values]
)
def test_rules_json_accepts_empty_array_and_rejects_non_array(spark, check):
    assert check(spark.range(3), "[]").isEmpty()
    with pytest.raises(ValueError, match="JSON array"):
        check(spark.range(3), "{}")
