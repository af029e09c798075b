"""Entry points for the monitoring and maintenance jobs that span all loads."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.filings.screening import validate_filings
from tallyhouse.plans.mapping import load as mapped_load
from tallyhouse.plans.mapping.control import declared_plan
from tallyhouse.plans.mapping.records import build_landing_source
from tallyhouse.plans.mapping.targets import CUSTOMERS
from tallyhouse.plans.operations import monitor
from tallyhouse.plans.orders import staging
from tallyhouse.plans.orders.load import ORDERS
from tallyhouse.sources.files import read_deliveries
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import create_local_df, read_table
from tallyhouse.streaming import archive, summaries


def feed_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily received and loaded volumes for the filing, order and customer feeds."""
    landing_files, lines = read_deliveries(spark, data_dir, "feed_lines")
    filings, _ = validate_filings(
        landing_files, read_table(spark, data_dir, "filing_lines")
    )
    order_files = staging.filter_order_files(landing_files)
    order_outcomes = staging.judge_files(
        order_files, staging.stage_orders(order_files, lines)
    )
    source = build_landing_source(landing_files, lines, CUSTOMERS)
    plan = declared_plan(read_table(spark, data_dir, "column_mappings"), CUSTOMERS)
    customer_outcomes, _ = mapped_load.validate_files(source, source.files, plan)
    customer_outcomes = monitor.with_data_line_count(customer_outcomes, lines)
    return monitor.compute_daily_feed_totals(
        landing_files, filings, order_outcomes, customer_outcomes
    )


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store in `data_dir` to drop outdated row versions, and list unused folders."""
    store = TableStore(spark, data_dir)
    tables = [
        ORDERS,
        summaries.MARGIN_TOTALS,
        summaries.RUNNING_DECISIONS,
        summaries.JOB_STATUS,
    ]
    if store.has(archive.DEDUPLICATED_TABLE):
        tables.append(
            archive.build_deduplicated_table(store.read(archive.DEDUPLICATED_TABLE))
        )
    for table in tables:
        if store.has(table.name):
            table.compact(store)
    unused = (
        (name, folder)
        for name in store.tables()
        for folder in store.unused_folders(name)
    )
    return create_local_df(spark, unused, "table_name string, unused_folder string")
