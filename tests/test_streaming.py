"""Streaming jobs produce the same tables regardless of input order, batching and restarts."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from tallyhouse.plans.filings.load import read_mart
from tallyhouse.plans.orders.load import ORDERS
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import jobs, summaries
from tallyhouse.streaming.batches import read_parquet_stream
from tests.awkward_tables import CUSTOMER_MAPPINGS, generate_edge_case_tables
from tests.deliveries import make_swap_line
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    write_rows,
    write_tables,
    write_text_file,
)

STREAMED_TABLES = {
    jobs.stream_filing_mart: "landing_files",
    jobs.stream_filing_intake: "landing_files",
    jobs.stream_orders_upsert: "landing_files",
    jobs.stream_mapped_load: "landing_files",
    jobs.stream_product_decisions: "product_stage",
    jobs.stream_future_dedup: "future_archive",
    jobs.stream_margin_daily_totals: "margin_accounts",
    jobs.stream_job_latest_run: "job_runs",
}

# The batch jobs that must also work on each stream's store.
BATCH_JOBS = {
    jobs.stream_filing_mart: "filing_error_log filing_stage_load filing_quarantine",
    jobs.stream_filing_intake: "filing_load_notices filing_count_reconcile filing_slice_purge",
    jobs.stream_orders_upsert: "orders_upsert orders_load_compare",
    jobs.stream_mapped_load: "mapped_customer_load mapped_load_rejects mapping_change_reload",
}


def remove_last_checkpoint_commit(store: TableStore) -> None:
    """Simulate a crash between the store commit and the checkpoint commit."""
    commit_files = sorted(Path(store.root).glob("checkpoints/*/commits/[0-9]"))
    commit_files[-1].with_name(f".{commit_files[-1].name}.crc").unlink(missing_ok=True)
    commit_files[-1].unlink()


def test_stream_with_trigger_interval_keeps_running(
    spark, awkward_dir, store, tmp_path
):
    rows = generate_edge_case_tables()["margin_accounts"]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    accounts_df = read_parquet_stream(spark, str(input_dir), "margin_accounts")
    query = summaries.stream_margin_totals(store, accounts_df, "100 milliseconds")
    try:
        for part in (0, 1):
            write_rows(tmp_path / "unfinished", "margin_accounts", rows[part::2])
            (tmp_path / "unfinished").rename(input_dir / f"{part}.parquet")
            # The first call may return on a trigger that listed the folder before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    totals_df = summaries.MARGIN_TOTALS.read(store)
    assert_matches_sql(totals_df, awkward_dir, "stream_margin_daily_totals")


def test_loads_files_directly_from_landing_folder(spark, store, tmp_path):
    data_dir = write_tables(tmp_path / "data", column_mappings=CUSTOMER_MAPPINGS)

    def write_landing_file(key, epoch_day, *lines):
        path = tmp_path / "data/landing" / key
        write_text_file(path, "\n".join(lines))
        os.utime(path, (0, epoch_day * 86400))

    def run_stream():
        files_df = jobs.stream_landing_folder(
            spark, data_dir, None, store.root, None, ["customer_master"]
        )
        return [
            outcome
            for _, outcome in collect_sorted_rows(files_df, "object_key", "outcome")
        ]

    # The deliveries are synthetic test data.
    write_landing_file(
        "filings/b/SDROS_IR_A_20241125.gz",
        100,
        make_swap_line(),
        make_swap_line(uti="newer"),
    )
    write_landing_file("orders/1.csv", 100, "header", "1,7,,")
    assert run_stream() == ["loadable", "merged"]
    write_landing_file(
        "filings/a/SDROS_IR_A_20241125.gz",
        1,
        make_swap_line(),
        make_swap_line(uti="months late"),
    )
    write_landing_file("orders/2.csv", 101, "header", "1,8,,")
    write_landing_file("customer_master/1.csv", 101, "acct_ref", "c1")
    assert run_stream() == ["refused", "loadable", "loadable", "merged", "merged"]
    assert collect_sorted_rows(read_mart(store), "uti", "arrived_at") == [
        ("newer", datetime(1970, 4, 11))
    ]
    assert collect_sorted_rows(ORDERS.read(store), "order_id", "customer_id") == [
        (1, 8)
    ]
