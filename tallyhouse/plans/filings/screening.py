"""Validate filings and select the current filing for each slice.

A filing's `fault` is the first match among `bad_name`, `bad_class`, `bad_date`, `bad_layout`
and `too_many_errors`; it is null for a loadable filing.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql_text import to_sql_literals
from tallyhouse.operators.joins import join_to_lookup
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.plans.filings.lines import (
    SPLIT_LINE_SQL,
    validate_lines,
    get_data_lines,
    build_staged_rows,
    cast_staged_rows,
)
from tallyhouse.plans.filings.names import SLICE_KEY, parse_filing_names
from tallyhouse.plans.filings.settings import DEFAULTS, FilingSettings
from tallyhouse.sources.files import ARRIVAL_ORDER
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

# Source filing metadata included in every stage and mart row.
LINEAGE_COLUMNS = ["file_id", *SLICE_KEY, "arrived_at", "layout"]
# The stage and mart tables are partitioned by asset class, then by file date.
PARTITION_COLUMNS = ["asset_class", "file_date"]


def validate_filings(
    landing_files: DataFrame, lines: DataFrame, settings: FilingSettings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Validate all filings, checking each data line once.

    Returns the filings with their `fault` and their `good_lines` and `bad_lines` counts, and the
    materialized data lines with their validation results.
    """
    filings = materialize(_validate_names_and_headers(landing_files, lines, settings))
    checked_lines = materialize(_repartition_and_validate(filings, lines, settings))
    return _apply_error_budget(filings, checked_lines, settings), checked_lines


def screen_filings(
    landing_files: DataFrame, lines: DataFrame, settings: FilingSettings = DEFAULTS
) -> DataFrame:
    """Return filings with their `fault`, parsing only those that could exceed the error budget."""
    can_exceed_budget = F.expr(
        f"fault IS NULL AND data_lines > {settings.max_bad_lines}"
    )
    filings, metrics = materialize_with_metrics(
        _validate_names_and_headers(landing_files, lines, settings),
        long=F.count(F.when(can_exceed_budget, 1)),
    )
    if not metrics["long"]:
        return filings
    checked_lines = _repartition_and_validate(
        filings.filter(can_exceed_budget), lines, settings
    )
    return materialize(
        _apply_error_budget(filings, checked_lines, settings).select(*filings.columns)
    )


def filter_loadable(filings: DataFrame) -> DataFrame:
    """Return the filings that passed validation."""
    return filings.filter("fault IS NULL")


def get_current_filings(filings: DataFrame) -> DataFrame:
    """Return the latest loadable filing for each slice, by arrival order."""
    return latest_per_key(
        filter_loadable(filings).select(*LINEAGE_COLUMNS), SLICE_KEY, ARRIVAL_ORDER
    )


def mart_rows(
    filings: DataFrame,
    lines: DataFrame,
    field_names: Iterable[str] | None = None,
    settings: FilingSettings = DEFAULTS,
) -> DataFrame:
    """Build the mart rows that loading these filings would produce, with the requested fields."""
    staged = build_staged_rows(
        get_current_filings(filings), lines, settings.format, field_names
    )
    return cast_staged_rows(staged, settings.format)


def _validate_names_and_headers(
    landing_files: DataFrame, lines: DataFrame, settings: FilingSettings
) -> DataFrame:
    filings = parse_filing_names(landing_files, settings)
    # Two scans are cheaper than one: the first filters to headers, the second prunes the text.
    headers = lines.filter("line_no = 1").selectExpr(
        "file_id", f"size({SPLIT_LINE_SQL}) AS width"
    )
    data_lines = lines.filter("line_no > 1").selectExpr("file_id", "NULL AS width")
    file_stats = (
        join_to_lookup(headers.union(data_lines), filings.select("file_id"), "file_id")
        .groupBy("file_id")
        .agg(F.expr("max(width) AS width"), F.expr("count_if(width IS NULL) AS lines"))
    )
    return filings.join(file_stats, "file_id", "left").selectExpr(
        "* EXCEPT (name_ok, file_dt, width, lines)",
        f"if(width IN ({to_sql_literals(settings.format.layouts)}), width, NULL) AS layout",
        "coalesce(lines, 0) AS data_lines",
        f"""CASE WHEN NOT name_ok THEN 'bad_name'
                 WHEN asset_class NOT IN ({to_sql_literals(settings.asset_classes)}) THEN 'bad_class'
                 WHEN file_date IS NULL THEN 'bad_date'
                 WHEN layout IS NULL THEN 'bad_layout'
            END AS fault""",
    )


def _repartition_and_validate(
    filings: DataFrame, lines: DataFrame, settings: FilingSettings
) -> DataFrame:
    """Rebalance lines before validating them, since shuffling is far cheaper than parsing.

    Each partition holds few asset classes and dates, so stage and mart get fewer, larger files.
    """
    data_lines = get_data_lines(
        filings.select("file_id", "layout", *PARTITION_COLUMNS), lines
    )
    rebalanced = data_lines.hint("rebalance", *PARTITION_COLUMNS).drop(
        *PARTITION_COLUMNS
    )
    return validate_lines(rebalanced, settings.format)


def _apply_error_budget(
    filings: DataFrame, checked_lines: DataFrame, settings: FilingSettings
) -> DataFrame:
    budget_fault_sql = f"if(count > {settings.max_bad_lines}, 'too_many_errors', NULL)"
    bad_line_counts = checked_lines.filter("NOT is_good").groupBy("file_id").count()
    return filings.join(bad_line_counts, "file_id", "left").selectExpr(
        "* EXCEPT (fault, count)",
        "if(fault IS NULL, coalesce(count, 0), NULL) AS bad_lines",
        "data_lines - bad_lines AS good_lines",
        f"coalesce(fault, {budget_fault_sql}) AS fault",
    )
