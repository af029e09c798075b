"""Entry points for the archive jobs, which read `option_archive` and `future_archive`.

The deduplication jobs never modify their input. They operate on the archive in `store_dir`, to
which each run first appends any input rows that have not been loaded yet.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.archive import cleanup, diagnostics, positions
from tallyhouse.plans.archive.cleanup import Grain
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table

YEAR_START = date(2024, 1, 1)
YEAR_END = date(2024, 12, 31)
RUN_TIME = datetime(2025, 2, 1)


def option_archive_dedup(
    spark: SparkSession,
    data_dir: str,
    start: date | None = YEAR_START,
    end: date | None = YEAR_END,
    store_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Deduplicate the option archive by calendar month and return the remaining rows."""
    store = _prepare_archive_store(spark, data_dir, "option_archive", store_dir)
    cleanup.clean_archive(store, start, end, Grain.MONTH, resume=resume)
    return cleanup.read_archive(store)


def future_archive_dedup(
    spark: SparkSession,
    data_dir: str,
    start: date | None = YEAR_START,
    end: date | None = YEAR_END,
    store_dir: str | None = None,
    max_deleted_per_day: int | None = None,
) -> DataFrame:
    """Deduplicate the futures archive by day and return the remaining rows."""
    store = _prepare_archive_store(spark, data_dir, "future_archive", store_dir)
    approve = (
        None
        if max_deleted_per_day is None
        else cleanup.limit_deletions(max_deleted_per_day)
    )
    cleanup.clean_archive(store, start, end, Grain.DAY, approve=approve)
    return cleanup.read_archive(store)


def future_dedup_resume(
    spark: SparkSession,
    data_dir: str,
    start: date | None = YEAR_START,
    end: date | None = YEAR_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Resume daily futures deduplication from the first incomplete day and return the run log."""
    store = _prepare_archive_store(spark, data_dir, "future_archive", store_dir)
    cleanup.clean_archive(store, start, end, Grain.DAY, resume=True)
    return cleanup.read_run_log(store).drop(
        "period_end", "execution_start", "execution_end"
    )


def option_dedup_deletion_log(
    spark: SparkSession,
    data_dir: str,
    start: date | None = YEAR_START,
    end: date | None = YEAR_END,
    run_time: datetime | None = RUN_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Deduplicate the option archive by day and return the deletion log."""
    store = _prepare_archive_store(spark, data_dir, "option_archive", store_dir)
    cleanup.clean_archive(store, start, end, Grain.DAY, run_time=run_time)
    return cleanup.read_deletion_log(store)


def future_dedup_deletion_log(
    spark: SparkSession,
    data_dir: str,
    start: date | None = YEAR_START,
    end: date | None = YEAR_END,
    run_time: datetime | None = RUN_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Deduplicate the futures archive by day and return the deletion log."""
    store = _prepare_archive_store(spark, data_dir, "future_archive", store_dir)
    cleanup.clean_archive(store, start, end, Grain.DAY, run_time=run_time)
    return cleanup.read_deletion_log(store)


def option_archive_restore(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2024, 3, 15),
    end: date | None = date(2024, 9, 10),
    store_dir: str | None = None,
) -> DataFrame:
    """Restore deleted option rows in a date range and return the archive with a `restored` flag.

    If the store has no archive yet, it is first loaded and deduplicated for the default year.
    """
    store = TableStore(spark, store_dir)
    if not store.has(cleanup.ARCHIVE):
        option_archive_dedup(spark, data_dir, store_dir=store.root)
    cleanup.restore_deleted(store, start, end)
    return cleanup.read_archive(store, with_restored=True)


def option_dedup_run_log(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2023, 9, 15),
    end: date | None = date(2025, 2, 10),
    store_dir: str | None = None,
) -> DataFrame:
    """Deduplicate the option archive by calendar month and return the run log."""
    store = _prepare_archive_store(spark, data_dir, "option_archive", store_dir)
    cleanup.clean_archive(store, start, end, Grain.MONTH)
    return cleanup.read_run_log(store).drop("run_no", "period_end")


def archive_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicates by firm and month without deleting them."""
    options, futures = _read_archives(spark, data_dir)
    return diagnostics.profile_duplicates(option=options, future=futures)


def approx_duplicate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly duplicate counts in one scan to show where deduplication is worthwhile."""
    options, futures = _read_archives(spark, data_dir)
    return diagnostics.estimate_duplicates(option=options, future=futures)


def option_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find option rows that exact deduplication misses only because of case, padding or blanks."""
    return diagnostics.find_near_duplicates(
        read_table(spark, data_dir, "option_archive")
    )


def future_conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find futures positions that were reported with different quantities."""
    return diagnostics.find_conflicting_reports(
        read_table(spark, data_dir, "future_archive")
    )


def trader_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's net futures and delta-weighted option positions per day and market."""
    return positions.compute_net_positions(*_read_archives(spark, data_dir))


def future_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of each futures market held by its five largest traders."""
    return positions.compute_market_concentration(
        read_table(spark, data_dir, "future_archive")
    )


def account_ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group traders linked by shared accounts, directly or transitively."""
    return positions.find_ownership_groups(*_read_archives(spark, data_dir))


def _read_archives(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    options = read_table(spark, data_dir, "option_archive")
    return options, read_table(spark, data_dir, "future_archive")


def _prepare_archive_store(
    spark: SparkSession, data_dir: str, table: str, store_dir: str | None
) -> TableStore:
    store = TableStore(spark, store_dir)
    cleanup.add_to_archive(store, read_table(spark, data_dir, table))
    return store
