"""Entry points for the streaming jobs.

Each job processes the files added to `inbox_dir` since its last run with the same `store_dir`, then
stops and returns its output table. Unless noted otherwise, `inbox_dir` contains Parquet files for
an input table and defaults to that table's path in `data_dir`.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.filings.load import FILING_REGISTRY, read_intake_log, read_mart
from tallyhouse.plans.filings.names import SLICE_KEY
from tallyhouse.plans.mapping.changes import read_stored_plan
from tallyhouse.plans.mapping.load import files_table
from tallyhouse.plans.mapping.targets import CUSTOMERS
from tallyhouse.plans.orders.load import ORDER_FILES, ORDERS
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table, get_table_path
from tallyhouse.streaming import archive, file_loads, summaries
from tallyhouse.streaming.batches import read_parquet_stream

_MART_OUTPUT_COLUMNS = [
    "file_id",
    "line_no",
    *SLICE_KEY,
    "uti",
    "valuamt",
    "rptdt",
    "record_key",
]
_FILE_OUTPUT_COLUMNS = ["file_id", "outcome", "loaded_records", "rejected_records"]
_ARCHIVE_OUTPUT_COLUMNS = """
    id reporting_firm_id account_code contract_market_code report_date long_qty short_qty
    trader_name copies
""".split()


def stream_landing_folder(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str | None = None,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    mapped_tables: Sequence[str] = (),
) -> DataFrame:
    """Load raw files from the landing folder and return each file's outcome.

    `inbox_dir` defaults to `landing` in `data_dir`. It contains plain or gzip text files in
    subfolders for `filings`, `orders` and each declared table in `mapped_tables`.
    """
    store = TableStore(spark, store_dir)
    landing_dir = inbox_dir or f"{data_dir}/landing"
    read_mappings = partial(read_table, spark, data_dir, "column_mappings")
    plans = [read_stored_plan(store, read_mappings(), name) for name in mapped_tables]
    query = file_loads.stream_folder(
        store, landing_dir, plans, files_per_batch=files_per_batch
    )
    query.awaitTermination()
    registry_dfs = [
        store.read(FILING_REGISTRY).selectExpr(
            "*", "coalesce(fault, 'loadable') AS outcome"
        ),
        *map(store.read, [ORDER_FILES, *map(files_table, mapped_tables)]),
    ]
    outcome_dfs = (df.select("file_id", "object_key", "outcome") for df in registry_dfs)
    return reduce(DataFrame.union, outcome_dfs)


def stream_filing_mart(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str | None = None,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load incoming filings and return the mart's main columns."""
    arrivals_df = _read_input_stream(
        spark, data_dir, "landing_files", inbox_dir, files_per_batch
    )
    return read_mart(_stream_filings(arrivals_df, data_dir, store_dir)).select(
        *_MART_OUTPUT_COLUMNS
    )


def stream_filing_intake(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str | None = None,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load incoming filings and return the intake log, with one entry per filing."""
    arrivals_df = _read_input_stream(
        spark, data_dir, "landing_files", inbox_dir, files_per_batch
    )
    return read_intake_log(_stream_filings(arrivals_df, data_dir, store_dir))


def stream_orders_upsert(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str | None = None,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming order files and return each order with its source file."""
    store = TableStore(spark, store_dir)
    arrivals_df = _read_input_stream(
        spark, data_dir, "landing_files", inbox_dir, files_per_batch
    )
    read_lines = partial(read_table, spark, data_dir, "feed_lines")
    file_loads.stream_orders(store, arrivals_df, read_lines).awaitTermination()
    return ORDERS.read(store).drop("arrived_at")


def stream_mapped_load(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str | None = None,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    table_name: str = CUSTOMERS,
) -> DataFrame:
    """Load a declared table's incoming files and return loaded and rejected counts per file."""
    store = TableStore(spark, store_dir)
    arrivals_df = _read_input_stream(
        spark, data_dir, "landing_files", inbox_dir, files_per_batch
    )
    read_lines = partial(read_table, spark, data_dir, "feed_lines")
    plan = read_stored_plan(
        store, read_table(spark, data_dir, "column_mappings"), table_name
    )
    file_loads.stream_mapped_files(
        store, arrivals_df, read_lines, plan
    ).awaitTermination()
    return store.read(files_table(table_name)).select(*_FILE_OUTPUT_COLUMNS)


def stream_product_decisions(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str | None = None,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each product file's decision as its records are staged, and return the decisions."""
    store = TableStore(spark, store_dir)
    staging_df = _read_input_stream(
        spark, data_dir, "product_stage", inbox_dir, files_per_batch
    )
    summaries.stream_decisions(store, staging_df).awaitTermination()
    return summaries.RUNNING_DECISIONS.read(store)


def stream_future_dedup(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str | None = None,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge incoming futures rows into the deduplicated archive and return its main columns."""
    store = TableStore(spark, store_dir)
    futures_df = _read_input_stream(
        spark, data_dir, "future_archive", inbox_dir, files_per_batch
    )
    archive.stream_deduplicated_rows(store, futures_df).awaitTermination()
    return (
        archive.build_deduplicated_table(futures_df)
        .read(store)
        .select(*_ARCHIVE_OUTPUT_COLUMNS)
    )


def stream_margin_daily_totals(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str | None = None,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return the daily margin totals from incoming account rows, including late data."""
    store = TableStore(spark, store_dir)
    accounts_df = _read_input_stream(
        spark, data_dir, "margin_accounts", inbox_dir, files_per_batch
    )
    summaries.stream_margin_totals(store, accounts_df).awaitTermination()
    return summaries.MARGIN_TOTALS.read(store)


def stream_job_latest_run(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str | None = None,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return each job's status from run records, which may arrive out of order."""
    store = TableStore(spark, store_dir)
    runs_df = _read_input_stream(
        spark, data_dir, "job_runs", inbox_dir, files_per_batch
    )
    jobs_df = read_table(spark, data_dir, "etl_jobs")
    summaries.stream_job_status(store, runs_df, jobs_df).awaitTermination()
    return summaries.JOB_STATUS.read(store)


def _read_input_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str | None,
    files_per_batch: int | None,
) -> DataFrame:
    # Use a glob pattern so the table path can be either a single file or a folder.
    default_path = get_table_path(data_dir, "{" + table + "}")
    return read_parquet_stream(spark, folder or default_path, table, files_per_batch)


def _stream_filings(
    arrivals_df: DataFrame, data_dir: str, store_dir: str | None
) -> TableStore:
    store = TableStore(arrivals_df.sparkSession, store_dir)
    read_lines = partial(read_table, store.spark, data_dir, "filing_lines")
    file_loads.stream_filings(store, arrivals_df, read_lines).awaitTermination()
    return store
