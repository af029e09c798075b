"""Entry points for the filing jobs, which read `landing_files` and `filing_lines`.

Every load job runs the same full load against the store in `store_dir`, or a scratch store if none
is given. The jobs differ only in their output and post-load steps.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql_text import literal
from tallyhouse.plans.filings import archive, load, monitoring, names, steps
from tallyhouse.plans.filings.load import Slices
from tallyhouse.plans.filings.screening import screen_filings
from tallyhouse.sources.files import read_deliveries
from tallyhouse.sources.reports import resolve_report_folder
from tallyhouse.sources.schemas import FILE_LINES_SCHEMA
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table

LINES = "filing_lines"
RECONCILIATION = "reconciliation"

_LINE_COLUMNS = ["file_id", "line_no", *names.SLICE_KEY]
_MART_OUTPUT_COLUMNS = """
    recordid uti cp1 cp2 exects expdt notlamtleg1 notlccyleg1 valuamt numofaccrdays rptdt upi
    record_key
""".split()
_STAGE_OUTPUT_COLUMNS = """
    layout recordid cp1 uti exects notlamtleg1 notlccyleg1 notlamtefctassoeffdtleg1
    fltrtdaycntconvleg2 prodnm rptdt upi dsbshrtnm dsbgrp
""".split()
_RELOAD_OUTPUT_COLUMNS = ["uti", "notlamtleg1", "valuamt", "valuts", "record_key"]
_PRODUCT_OUTPUT_COLUMNS = """
    upi file_id dsbastcl dsbinstrtyp dsbprd dsbnotlccy dsbrefrttrmval dsblstuptdttm dsbsts dsbshrtnm
    dsbgrp
""".split()


def filing_full_load(
    spark: SparkSession,
    data_dir: str,
    unpacked_dir: str | None = None,
    line_end: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run all load steps for new filings in one commit and return each table's row count."""
    store = _prepare_filing_store(spark, data_dir, store_dir, unpacked_dir, line_end)
    return load.count_table_rows(store)


def filing_mart_load(
    spark: SparkSession,
    data_dir: str,
    unpacked_dir: str | None = None,
    line_end: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Load new filings into the mart and return its main columns.

    If `unpacked_dir` is set, lines are read from the gzip files in that directory.
    """
    store = _prepare_filing_store(spark, data_dir, store_dir, unpacked_dir, line_end)
    return load.read_mart(store).select(*_LINE_COLUMNS, *_MART_OUTPUT_COLUMNS)


def filing_stage_load(
    spark: SparkSession,
    data_dir: str,
    unpacked_dir: str | None = None,
    line_end: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage new filings of all layouts in one wide text table and return its main columns.

    If `unpacked_dir` is set, lines are read from the gzip files in that directory.
    """
    store = _prepare_filing_store(spark, data_dir, store_dir, unpacked_dir, line_end)
    return load.read_stage(store).select(*_LINE_COLUMNS, *_STAGE_OUTPUT_COLUMNS)


def filing_error_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Log the validation errors for each rejected line so the filer can correct it."""
    store = _prepare_filing_store(spark, data_dir, store_dir)
    return store.read(steps.ERROR_LOG).drop("column_length", "loaded_at")


def filing_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine every line that was not loaded, with its raw text and rejection reason."""
    return (
        _prepare_filing_store(spark, data_dir, store_dir)
        .read(steps.QUARANTINE)
        .drop("file_date")
    )


def filing_quarantine_reload(
    spark: SparkSession,
    data_dir: str,
    corrections_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Move corrected lines from quarantine to stage and mart, and return each line's destination.

    `corrections_dir` contains Parquet rows of `file_id`, `line_no` and the corrected `line_text`.
    """
    store = _prepare_filing_store(spark, data_dir, store_dir)
    if corrections_dir:
        load.reload_quarantine(
            store, spark.read.schema(FILE_LINES_SCHEMA).parquet(corrections_dir)
        )
    return load.read_line_destinations(store, _RELOAD_OUTPUT_COLUMNS)


def filing_file_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Record each filing's load status with its expected and actual row counts."""
    store = _prepare_filing_store(spark, data_dir, store_dir)
    return store.read(steps.FILE_AUDIT).drop("stop_time")


def filing_new_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert newly reported products into the product dimension."""
    store = _prepare_filing_store(spark, data_dir, store_dir)
    return store.read(steps.PRODUCTS).select(*_PRODUCT_OUTPUT_COLUMNS)


def filing_load_notices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write a success or failure notification to the outbox for each filing."""
    return _prepare_filing_store(spark, data_dir, store_dir).read(steps.OUTBOX)


def filing_count_reconcile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile each filing's line counts. The stored table also flags mismatches."""
    store = _prepare_filing_store(spark, data_dir, store_dir)
    with store.commit() as commit:
        reconciled = commit.replace(RECONCILIATION, load.reconcile_counts(store))
    return reconciled.drop("balanced")


def filing_slice_purge(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[Slices] = (
        Slices(date(2024, 11, 28)),
        Slices(date(2024, 12, 2), "IR"),
    ),
    store_dir: str | None = None,
) -> DataFrame:
    """Purge slices from stage and mart, and return each slice's row counts before and after."""
    return load.purge_slices(
        _prepare_filing_store(spark, data_dir, store_dir), requests
    )


def filing_store_cleanup(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2024, 11, 28),
    last_date: date = date(2024, 12, 2),
    asset_class: str | None = None,
    filer: str | None = None,
    requested_on: date = date(2024, 12, 5),
    store_dir: str | None = None,
) -> DataFrame:
    """Withdraw a range of file dates, vacuum storage, and count each filing's remaining rows.

    Filings that arrived before `requested_on` are loaded first. The rest are loaded after the
    withdrawal and repopulate their slices. Only files written by this application are deleted;
    unused folders from earlier applications are logged as warnings.
    """
    store = TableStore(spark, store_dir)
    arrivals, lines = read_deliveries(spark, data_dir, LINES)
    arrived_before_request = f"arrived_at < {literal(requested_on)}"
    load.load_filings(store, arrivals.filter(arrived_before_request), lines)
    load.withdraw_slices(
        store, [Slices(first_date, asset_class, filer, last_date)], requested_on
    )
    load.load_filings(store, arrivals, lines)
    for folder in load.vacuum_storage(store):
        logging.getLogger(__name__).warning(
            "No longer used, and safe to remove: %s", folder
        )
    return load.get_storage_usage(store)


def filing_arrival_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write manifests with the staging, load and archive targets derived from each file name."""
    instructions = names.build_load_instructions(
        read_table(spark, data_dir, "landing_files")
    )
    names.write_manifests(instructions, resolve_report_folder(spark, output_dir))
    return instructions.drop("source")


def filing_archive_by_filer(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Archive new filings by filer and return a summary of the archive."""
    store = TableStore(spark, store_dir)
    archive.archive_filings(store, *read_deliveries(spark, data_dir, LINES))
    return archive.summarize_archive(store)


def filing_missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the business days for which a filing is missing, unusable or late."""
    return monitoring.find_missing_deliveries(
        screen_filings(*read_deliveries(spark, data_dir, LINES))
    )


def filing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile field completeness and text truncation for each asset class."""
    arrivals, lines = read_deliveries(spark, data_dir, LINES)
    return monitoring.profile_fields(screen_filings(arrivals, lines), lines)


def filing_redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes between each redelivered filing and its previous version."""
    arrivals, lines = read_deliveries(spark, data_dir, LINES)
    return monitoring.diff_redeliveries(screen_filings(arrivals, lines), lines)


def _prepare_filing_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    unpacked_dir: str | None = None,
    line_end: str | None = None,
) -> TableStore:
    store = TableStore(spark, store_dir)
    load.load_filings(
        store, *read_deliveries(spark, data_dir, LINES, unpacked_dir, line_end)
    )
    return store
