"""Entry points for the data-quality jobs. The product jobs read `product_stage`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.quality import column_rules, product_load, product_reports
from tallyhouse.plans.quality.column_rules import (
    ColumnRule,
    serialize_rules,
    value_list,
)
from tallyhouse.plans.quality.product_rules import (
    ALLOWED_CODES,
    ALLOWED_VALUES,
    MANDATORY,
    ValidationRule,
)
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table, read_table_with_inferred_schema

_CODE_RULES = [
    ColumnRule(name, None, value_list(codes)) for name, codes in ALLOWED_CODES.items()
]

PRODUCT_CODE_RULES = serialize_rules(_CODE_RULES)

# Sample rule documents to use as templates. Together they cover every failure mode.
SAMPLE_PRODUCT_RULES = serialize_rules(
    [
        *_CODE_RULES,
        ColumnRule("uic"),
        ColumnRule("strike_style", None, "'A','E'"),
        ColumnRule("unit_of_measure", None, "'OZ','LB'"),
        ColumnRule("currency", None, "'USD"),
    ]
)
SAMPLE_OPTION_RULES = """[
    {"ColumnName": "id", "ExpectedDataType": "bigint"},
    {"ColumnName": "put_call_indicator", "ExpectedDataType": "string", "ValidValues": "'C','P'"},
    {"ColumnName": "commercial_flag", "ExpectedDataType": "string", "ValidValues": "'Y','N'"},
    {"ColumnName": "strike_price", "ExpectedDataType": "decimal"},
    {"ColumnName": "long_qty", "ExpectedDataType": "int", "ValidValues": "0"},
    {"ColumnName": "short_qty", "ExpectedDataType": "double"},
    {"ColumnName": "account_type_code", "ExpectedDataType": "string", "ValidValues": "'RETAIL'"},
    {"ColumnName": "country_code", "ValidValues": "'ZZ'"},
    {"ColumnName": "trader_lei", "ExpectedDataType": "string"}
]"""

_MART_DISPLAY_COLUMNS = """
    audit_id submitter_id file_date report_id uic instrument_code product_type status
    contract_multiplier last_trading_date with_notice
""".split()


def product_validated_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate new product files, load the accepted ones, and return the mart's main columns."""
    stage = _read_product_stage(spark, data_dir)
    store = _run_file_decisions(TableStore(spark, store_dir), stage)
    product_load.load_accepted(store, stage)
    return store.read(product_load.PRODUCT_MART).select(*_MART_DISPLAY_COLUMNS)


def product_file_decision(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Accept or reject each new product file without loading it."""
    return _run_file_decisions(
        TableStore(spark, store_dir), _read_product_stage(spark, data_dir)
    ).read(product_load.DECISIONS)


def product_file_notices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Accept or reject each new product file and return the findings to report to submitters."""
    store = _run_file_decisions(
        TableStore(spark, store_dir), _read_product_stage(spark, data_dir)
    )
    return store.read(product_load.NOTICES).drop("insert_date")


def product_mandatory_findings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Record and return findings for product records with a missing mandatory value."""
    return _get_rule_findings(
        TableStore(spark, store_dir), _read_product_stage(spark, data_dir), MANDATORY
    )


def product_allowed_value_findings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Record and return findings for product records with an invalid code."""
    return _get_rule_findings(
        TableStore(spark, store_dir),
        _read_product_stage(spark, data_dir),
        ALLOWED_VALUES,
    )


def product_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation failures by submitter, month, rule and column."""
    return product_reports.profile_failures(_read_product_stage(spark, data_dir))


def column_rules_check(
    spark: SparkSession,
    data_dir: str,
    table: str = "product_stage",
    rules: str = SAMPLE_PRODUCT_RULES,
) -> DataFrame:
    """List the JSON rules whose column is missing or contains no allowed value."""
    failures = column_rules.failed_rules(
        read_table_with_inferred_schema(spark, data_dir, table), rules
    )
    return failures.drop("expected_data_type")


def column_rules_typed_check(
    spark: SparkSession,
    data_dir: str,
    table: str = "option_archive",
    rules: str = SAMPLE_OPTION_RULES,
) -> DataFrame:
    """List the JSON rules whose column is missing, has the wrong type or has no allowed value."""
    return column_rules.failed_rules(
        read_table_with_inferred_schema(spark, data_dir, table), rules
    )


def column_rules_strict_check(
    spark: SparkSession,
    data_dir: str,
    table: str = "product_stage",
    rules: str = PRODUCT_CODE_RULES,
) -> DataFrame:
    """Count the column values outside each JSON rule's allowed list."""
    return column_rules.count_invalid_values(
        read_table_with_inferred_schema(spark, data_dir, table), rules
    )


def _read_product_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_stage")


def _run_file_decisions(store: TableStore, stage: DataFrame) -> TableStore:
    product_load.run_rules(store, stage)
    product_load.decide_files(store)
    return store


def _get_rule_findings(
    store: TableStore, stage: DataFrame, rule: ValidationRule
) -> DataFrame:
    product_load.run_rules(store, stage, [rule])
    findings = store.read(product_load.RULE_AUDIT).filter(
        F.col("rule_id") == rule.rule_id
    )
    return findings.drop("insert_date")
