"""Entry points for metadata-driven loads.

Jobs use the control table in `store_dir` once a change has created it, and otherwise fall back to
`column_mappings`. A table's input is the `landing_files` in the folder named after it, with their
lines in `feed_lines`. If `source_dir` is set, its `source_format` files are read instead.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.mapping import changes, load, records
from tallyhouse.plans.mapping.changes import (
    AddMapping,
    Change,
    ChangeRequest,
    SetActive,
    SetRule,
    SetSource,
)
from tallyhouse.plans.mapping.control import (
    LoadPlan,
    declared_plan,
    open_plan,
    build_open_plans,
)
from tallyhouse.plans.mapping.targets import CUSTOMERS
from tallyhouse.sources.files import read_deliveries
from tallyhouse.sources.reports import resolve_report_folder, write_csv
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table

CUSTOMER_FEED_CHANGES = (
    SetRule(CUSTOMERS, "cntry", "country_code", "UPPER(source_column)"),
    SetActive(CUSTOMERS, "full_nm", "customer_name", False),
    AddMapping(CUSTOMERS, "channel", "sales_channel"),
)
CUSTOMER_FEED_PROPOSAL = (
    SetRule(CUSTOMERS, None, "customer_name", "TRIM(source_column)"),
    SetRule(CUSTOMERS, None, "country_code", "UPPER(source_column)"),
    SetActive(CUSTOMERS, None, "birth_date", False),
)
_RENAMED_COLUMNS = (
    SetSource(CUSTOMERS, None, "customer_name", "FULL_NM"),
    SetSource(CUSTOMERS, None, "country_code", "country"),
)
CUSTOMER_FEED_REQUESTS = (
    ChangeRequest(
        "steward_a", [SetActive(CUSTOMERS, None, "birth_date", False)], True, "births"
    ),
    ChangeRequest("steward_b", _RENAMED_COLUMNS, True, "renamed-columns"),
    ChangeRequest(
        "analyst", [SetActive(CUSTOMERS, None, "credit_limit", False)], False, "limits"
    ),
)


def mapped_customer_load(
    spark: SparkSession,
    data_dir: str,
    table_name: str = CUSTOMERS,
    source_dir: str | None = None,
    source_format: str = records.CSV,
    store_dir: str | None = None,
) -> DataFrame:
    """Load new files into a declared table using its standard mappings, and return the table."""
    source = _resolve_source(spark, data_dir, table_name, source_dir, source_format)
    return load.read_target(
        _load_into_store(source, data_dir, table_name, store_dir), table_name
    )


def mapped_load_any_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str = CUSTOMERS,
    source_dir: str | None = None,
    source_format: str = records.CSV,
    store_dir: str | None = None,
) -> DataFrame:
    """Load new files into a table defined only in the control table, and return the table."""
    source = _resolve_source(spark, data_dir, table_name, source_dir, source_format)
    return load.read_target(
        _load_into_store(source, data_dir, table_name, store_dir, open_plan), table_name
    )


def mapped_tables_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load new `source_files` into all tables with custom rules, and return each file's outcome.

    Mappings in `rule_mappings` take precedence over those in the control table.
    """
    store = TableStore(spark, store_dir)
    files = read_table(spark, data_dir, "source_files").filter(
        F.col("table_name") != CUSTOMERS
    )
    source = records.build_text_source(
        files, read_table(spark, data_dir, "source_lines")
    )
    control = changes.read_current_control(store, _read_control(spark, data_dir))
    plans = build_open_plans(
        files, control, read_table(spark, data_dir, "rule_mappings")
    )
    return load.load_tables(store, plans, source)


def mapped_load_rejects(
    spark: SparkSession,
    data_dir: str,
    table_name: str = CUSTOMERS,
    source_dir: str | None = None,
    source_format: str = records.CSV,
    store_dir: str | None = None,
) -> DataFrame:
    """Load new files into a declared table, and return each rejected record's failed checks."""
    source = _resolve_source(spark, data_dir, table_name, source_dir, source_format)
    store = _load_into_store(source, data_dir, table_name, store_dir)
    return store.read(load.rejects_table_name(table_name)).drop("line_text")


def mapping_source_check(
    spark: SparkSession,
    data_dir: str,
    table_name: str = CUSTOMERS,
    source_dir: str | None = None,
    source_format: str = records.CSV,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Check each file's columns against the mappings and report invalid mappings. Loads no data."""
    plan = changes.read_stored_plan(
        TableStore(spark, store_dir), _read_control(spark, data_dir), table_name
    )
    write_csv(
        plan.problem_table(spark),
        f"{resolve_report_folder(spark, output_dir)}/mapping_problems",
    )
    source = _resolve_source(spark, data_dir, table_name, source_dir, source_format)
    checked_files = records.check_file_columns(
        source.describe(source.files), plan.source_columns
    )
    return checked_files.drop("object_key", "columns")


def mapping_history_update(
    spark: SparkSession,
    data_dir: str,
    wanted: Sequence[Change] = CUSTOMER_FEED_CHANGES,
    at: datetime | None = datetime(2025, 2, 1),
    user: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Update and return the stored control table. `user` defaults to the Spark user."""
    store = TableStore(spark, store_dir)
    changes.import_control_table(store, _read_control(spark, data_dir))
    request = ChangeRequest(user or spark.sparkContext.sparkUser(), wanted)
    changes.change_mappings(store, request, at)
    return store.read(changes.CONTROL_TABLE)


def mapping_change_impact(
    spark: SparkSession,
    data_dir: str,
    table_name: str = CUSTOMERS,
    proposal: Sequence[Change] = CUSTOMER_FEED_PROPOSAL,
    source_dir: str | None = None,
    source_format: str = records.CSV,
    store_dir: str | None = None,
) -> DataFrame:
    """Dry-run proposed changes, and return the records whose outcome or values would differ."""
    control = changes.read_current_control(
        TableStore(spark, store_dir), _read_control(spark, data_dir)
    )
    return load.compare_plans(
        _resolve_source(spark, data_dir, table_name, source_dir, source_format),
        declared_plan(control, table_name),
        declared_plan(changes.with_changes(control, proposal), table_name),
    )


def mapping_change_reload(
    spark: SparkSession,
    data_dir: str,
    table_name: str = CUSTOMERS,
    requests: Sequence[ChangeRequest] = CUSTOMER_FEED_REQUESTS,
    source_dir: str | None = None,
    source_format: str = records.CSV,
    store_dir: str | None = None,
) -> DataFrame:
    """Load new files, then apply each approved request and retry outstanding failures.

    Returns the table, including the run that loaded each record and the user whose change
    triggered that run.
    """
    store = TableStore(spark, store_dir)
    control = _read_control(spark, data_dir)
    source = _resolve_source(spark, data_dir, table_name, source_dir, source_format)
    changes.import_control_table(store, control)
    plan = changes.read_stored_plan(store, control, table_name)
    load.load_mapped(store, plan, source)
    # Recover from a previous run that was interrupted between a change and its reload.
    load.reload_failures(store, plan, source)
    for request in requests:
        changes.change_mappings(store, request)
        load.reload_failures(
            store, changes.read_stored_plan(store, control, table_name), source
        )
    return store.read(table_name)


def _read_control(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_mappings")


def _resolve_source(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    source_dir: str | None,
    source_format: str,
) -> records.Source:
    if source_dir:
        return records.read_source(spark, source_dir, source_format)
    return records.build_landing_source(
        *read_deliveries(spark, data_dir, "feed_lines"), table_name
    )


def _load_into_store(
    source: records.Source,
    data_dir: str,
    table_name: str,
    store_dir: str | None,
    planner: Callable[[DataFrame, str], LoadPlan] = declared_plan,
) -> TableStore:
    store = TableStore(source.files.sparkSession, store_dir)
    plan = changes.read_stored_plan(
        store, _read_control(store.spark, data_dir), table_name, planner
    )
    load.load_mapped(store, plan, source)
    return store
