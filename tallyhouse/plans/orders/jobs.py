"""Entry points for the order jobs.

The load jobs read `landing_files`. Lines come from the CSV files in `unpacked_dir` if it is set,
otherwise from `feed_lines`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.orders import load, saved_queries, staging
from tallyhouse.sources.files import read_deliveries
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table_with_inferred_schema

LINES_TABLE = "feed_lines"


def orders_csv_staging(
    spark: SparkSession,
    data_dir: str,
    unpacked_dir: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Parse all order files into typed rows, flagging malformed lines."""
    landing_files, lines = read_deliveries(
        spark, data_dir, LINES_TABLE, unpacked_dir, line_end
    )
    return staging.stage_orders(staging.filter_order_files(landing_files), lines)


def orders_refusal_reasons(
    spark: SparkSession,
    data_dir: str,
    unpacked_dir: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """List the lines that a sender must correct before a rejected file can be merged."""
    return staging.get_rejection_reasons(
        orders_csv_staging(spark, data_dir, unpacked_dir, line_end)
    )


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    unpacked_dir: str | None = None,
    line_end: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert new order files into the orders table and return the table."""
    store = TableStore(spark, store_dir)
    sources = read_deliveries(spark, data_dir, LINES_TABLE, unpacked_dir, line_end)
    load.load_orders(store, *sources)
    return load.ORDERS.read(store).select(*staging.ORDER_FIELDS)


def orders_merge_log(
    spark: SparkSession,
    data_dir: str,
    unpacked_dir: str | None = None,
    line_end: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert new order files and return the per-file merge log."""
    store = TableStore(spark, store_dir)
    load.load_orders(
        store, *read_deliveries(spark, data_dir, LINES_TABLE, unpacked_dir, line_end)
    )
    return store.read(load.MERGE_LOG)


def orders_load_compare(
    spark: SparkSession,
    data_dir: str,
    unpacked_dir: str | None = None,
    line_end: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert new order files and return orders that are missing or stale due to rejected files."""
    store = TableStore(spark, store_dir)
    sources = read_deliveries(spark, data_dir, LINES_TABLE, unpacked_dir, line_end)
    load.load_orders(store, *sources)
    return load.compare_with_sources(store, *sources)


def saved_query_run(
    spark: SparkSession,
    data_dir: str,
    query_name: str = "monthly_order_totals",
    tables: Sequence[str] = ("orders",),
    store_dir: str | None = None,
) -> DataFrame:
    """Run a query from the stored catalog, with `tables` from `data_dir` registered as temp views.

    A script with no result set returns one row of `status` and `message`. Raises on failure.
    """
    store = TableStore(spark, store_dir)
    if not store.has(saved_queries.CATALOG):
        saved_queries.save_queries(store, saved_queries.STANDARD_QUERIES)
    for table in tables:
        read_table_with_inferred_schema(spark, data_dir, table).createOrReplaceTempView(
            table
        )
    return saved_queries.run_saved_query(store, query_name).as_table(spark)
