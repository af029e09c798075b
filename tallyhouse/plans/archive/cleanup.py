"""Deduplicate a stored archive period by period, with a full audit trail.

A store holds the `archive`, a `deletion_log` from which every deleted row can be restored, and a
`run_log` with one entry per attempted period. Duplicates share a report date, so periods are
independent. A single pass finds the duplicates for the whole range. Each month is then committed
separately, so an interrupted run keeps its completed months. Only monthly partitions with rows to
delete are rewritten.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from enum import Enum
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, timestamp_literal, utc_now
from tallyhouse.functions.sql_text import between
from tallyhouse.operators.duplicates import find_duplicate_rows
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.session import running_ahead
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.store import StagedWrite, TableStore
from tallyhouse.sources.tables import create_local_df

ARCHIVE = "archive"
DELETION_LOG = "deletion_log"
RUN_LOG = "run_log"
SUCCESS, FAILED = "Success", "Failed"

RUN_LOG_SCHEMA = """
    log_id int, run_no int, report_date date, period_end date, execution_start timestamp_ntz,
    execution_end timestamp_ntz, status string, duplicates_found bigint, error_message string
"""

_MONTH, _RESTORED = "report_month", "restored"
_ONE_DAY = timedelta(days=1)
_MONTHS_PER_BATCH = 4


class Period(NamedTuple):
    """An inclusive date range that is deduplicated and logged as a unit."""

    first: date
    last: date


class Grain(Enum):
    """The length of a period."""

    DAY = "day"
    MONTH = "month"

    def periods(self, start: date | None, end: date | None) -> list[Period]:
        """Return the full periods covering the range, or an empty list if either date is None."""
        if start is None or end is None:
            return []
        period_start = start if self is Grain.DAY else start.replace(day=1)
        periods = []
        while period_start <= end:
            next_start = (
                period_start + _ONE_DAY
                if self is Grain.DAY
                else _next_month(period_start)
            )
            periods.append(Period(period_start, next_start - _ONE_DAY))
            period_start = next_start
        return periods

    def first_day(self, date_col: str) -> Column:
        """Truncate `date_col` to the first day of its period."""
        return F.col(date_col) if self is Grain.DAY else month_start(date_col)


# Callback that receives a period and the number of rows to delete. It raises to block the deletion.
ApprovalCheck = Callable[[Period, int], None]


class CleanupFailed(Exception):
    """Cleanup failed for a period. That period is unchanged and earlier periods are committed."""

    def __init__(self, period: Period, cause: Exception):
        super().__init__(f"Cleaning {period.first} to {period.last} failed: {cause}")
        self.period = period


def limit_deletions(limit: int) -> ApprovalCheck:
    """Return an approval check that rejects periods with more than `limit` rows to delete."""

    def check_limit(period: Period, duplicate_count: int) -> None:
        if duplicate_count > limit:
            raise ValueError(
                f"{duplicate_count} rows would be deleted, but the limit is {limit}."
            )

    return check_limit


def add_to_archive(store: TableStore, df: DataFrame) -> None:
    """Append the rows whose id is in neither the archive nor the deletion log."""
    with store.commit() as commit:
        for table in filter(store.has, (ARCHIVE, DELETION_LOG)):
            df = df.join(store.read(table).select("id"), "id", "left_anti")
        commit.append(
            ARCHIVE, _with_month(df.withColumn(_RESTORED, F.lit(False))), [_MONTH]
        )


def read_archive(store: TableStore, *, with_restored: bool = False) -> DataFrame:
    """Read the archive. `with_restored` includes a flag for rows that were deleted and restored."""
    df = store.read(ARCHIVE).drop(_MONTH)
    return df if with_restored else df.drop(_RESTORED)


def read_deletion_log(store: TableStore) -> DataFrame:
    """Read the deleted rows with their `deleted_at` timestamps."""
    return store.read(
        DELETION_LOG, _with_deleted_at(read_archive(store), None).schema
    ).drop(_MONTH)


def read_run_log(store: TableStore) -> DataFrame:
    """Read the run log, which has one entry per run and attempted period."""
    return store.read(RUN_LOG, RUN_LOG_SCHEMA)


def clean_archive(
    store: TableStore,
    start: date | None,
    end: date | None,
    grain: Grain,
    *,
    resume: bool = False,
    run_time: datetime | None = None,
    approve: ApprovalCheck | None = None,
) -> None:
    """Deduplicate the periods covering `start` to `end`, keeping each duplicate set's highest id.

    With `resume`, the run starts at the first period not marked successful in the run log.
    Raises `CleanupFailed` after logging the first period that fails or is not approved.
    """
    periods = grain.periods(start, end)
    if resume and periods:
        periods = _get_periods_to_resume(store, periods)
    last_log_id, last_run_no = (
        read_run_log(store).agg(F.max("log_id"), F.max("run_no")).first()
    )
    run = _CleanupRun(
        store,
        grain,
        run_time or utc_now(),
        approve,
        (last_run_no or 0) + 1,
        last_log_id or 0,
    )
    if periods:
        run.clean(periods)


def restore_deleted(store: TableStore, start: date | None, end: date | None) -> None:
    """Move rows in the report date range from the deletion log back into the archive.

    Rows whose id is already in the archive are only removed from the log. Does nothing if either
    date is None.
    """
    if start is None or end is None or not store.has(DELETION_LOG):
        return
    in_range = between("report_date", start, end)
    with store.commit() as commit:
        deleted_rows = _filter_by_report_date(store.read(DELETION_LOG), start, end)
        months = deleted_rows.select(_MONTH).distinct().collect()
        if not months:
            return
        rows_to_restore = deleted_rows.join(
            store.read(ARCHIVE).select("id"), "id", "left_anti"
        )
        commit.append(
            ARCHIVE,
            rows_to_restore.drop("deleted_at").withColumn(_RESTORED, F.lit(True)),
        )
        remaining_log = commit.take_partitions(DELETION_LOG, months).filter(
            f"NOT {in_range}"
        )
        commit.append(DELETION_LOG, remaining_log)


class _RunLogEntry(NamedTuple):
    log_id: int
    period: Period
    status: str
    duplicates: int | None
    error: str | None = None

    def month(self) -> date:
        return self.period.first.replace(day=1)


@dataclass
class _CleanupRun:
    store: TableStore
    grain: Grain
    run_time: datetime
    approve: ApprovalCheck | None
    run_no: int
    last_log_id: int

    @scratch_scope()
    def clean(self, periods: Sequence[Period]) -> None:
        """Deduplicate and commit the periods in order, logging and raising on the first failure."""
        started_at = utc_now()
        try:
            duplicate_rows, counts = self._find_surplus(
                periods[0].first, periods[-1].last
            )
        except Exception as error:
            if len(periods) == 1:
                raise self._failure(periods[0], started_at, error) from error
            # Spark errors do not identify the failing period, so bisect the range to find it.
            self.clean(periods[: len(periods) // 2])
            self.clean(periods[len(periods) // 2 :])
            return
        approved_counts = {}
        for period in periods:
            duplicate_count = counts.get(period.first, 0)
            try:
                if self.approve:
                    self.approve(period, duplicate_count)
            except Exception as error:
                self._commit_by_month(approved_counts, duplicate_rows)
                raise self._failure(period, started_at, error) from error
            approved_counts[period] = duplicate_count
        self._commit_by_month(approved_counts, duplicate_rows)

    def _find_surplus(
        self, start: date, end: date
    ) -> tuple[DataFrame, dict[date, int]]:
        """Return the rows to delete, materialized by month, and their counts by period start."""
        df = _filter_by_report_date(self.store.read(ARCHIVE), start, end).drop(
            _MONTH, _RESTORED
        )
        with TableStore(self.store.spark).commit() as scratch:
            duplicate_rows = scratch.append(
                "surplus", _with_month(find_duplicate_rows(df)), [_MONTH]
            )
        return duplicate_rows, dict(
            duplicate_rows.groupBy(self.grain.first_day("report_date"))
            .count()
            .collect()
        )

    def _commit_by_month(
        self, duplicate_counts: dict[Period, int], duplicate_rows: DataFrame
    ) -> None:
        """Stage several months concurrently and commit them in order as they become ready."""
        archive = self.store.read(ARCHIVE)
        started_at = utc_now()
        entries = (
            _RunLogEntry(log_id, period, SUCCESS, count)
            for log_id, (period, count) in enumerate(
                duplicate_counts.items(), self.last_log_id + 1
            )
        )
        entries_by_month = [
            list(group) for _, group in groupby(entries, _RunLogEntry.month)
        ]
        write_tasks = [
            partial(self._draft_month, group, archive, duplicate_rows)
            for group in entries_by_month
        ]
        with running_ahead(self.store.spark, write_tasks, _MONTHS_PER_BATCH) as futures:
            for month_entries, future in zip(entries_by_month, futures, strict=True):
                try:
                    with self.store.commit() as commit:
                        if any(entry.duplicates for entry in month_entries):
                            commit.take_partitions(
                                ARCHIVE, [[month_entries[0].month()]]
                            )
                        for staged_write in future.result():
                            commit.add(staged_write)
                except Exception as error:
                    raise self._failure(
                        month_entries[0].period, started_at, error
                    ) from error
                self.last_log_id += len(month_entries)

    def _draft_month(
        self,
        entries: Sequence[_RunLogEntry],
        archive: DataFrame,
        duplicate_rows: DataFrame,
    ) -> list[StagedWrite]:
        started_at, staged_writes = utc_now(), []
        if any(entry.duplicates for entry in entries):
            deleted_rows = _filter_by_report_date(
                duplicate_rows, entries[0].period.first, entries[-1].period.last
            )
            month_rows = archive.filter(F.col(_MONTH) == entries[0].month())
            retained_rows = month_rows.join(
                broadcast_if_small(deleted_rows.select("id")), "id", "left_anti"
            )
            for table, df in (ARCHIVE, retained_rows), (
                DELETION_LOG,
                _with_deleted_at(deleted_rows, self.run_time),
            ):
                staged_writes.append(self.store.draft(table, df, [_MONTH]))
        return [*staged_writes, self._draft_log(entries, started_at)]

    def _failure(
        self, period: Period, started_at: datetime, error: Exception
    ) -> CleanupFailed:
        """Log the failed period and return the exception for the caller to raise."""
        failure = CleanupFailed(period, error)
        entry = _RunLogEntry(self.last_log_id + 1, period, FAILED, None, str(failure))
        with self.store.commit() as commit:
            commit.add(self._draft_log([entry], started_at))
        return failure

    def _draft_log(
        self, entries: Sequence[_RunLogEntry], started_at: datetime
    ) -> StagedWrite:
        ended_at = max(started_at, utc_now())
        rows = (
            (log_id, self.run_no, *period, started_at, ended_at, *outcome)
            for log_id, period, *outcome in entries
        )
        log_df = create_local_df(self.store.spark, rows, RUN_LOG_SCHEMA)
        return self.store.draft(RUN_LOG, log_df.coalesce(1))


def _get_periods_to_resume(store: TableStore, periods: list[Period]) -> list[Period]:
    run_log = read_run_log(store).filter(
        between("report_date", periods[0].first, periods[-1].first)
    )
    successes = run_log.filter(F.col("status") == SUCCESS).select(
        "report_date", "period_end"
    )
    completed_periods = {Period(*row) for row in successes.distinct().collect()}
    pending_indices = (
        i for i, period in enumerate(periods) if period not in completed_periods
    )
    return periods[next(pending_indices, len(periods)) :]


def _filter_by_report_date(df: DataFrame, start: date, end: date) -> DataFrame:
    """Filter to the report date range, using the month column for partition pruning."""
    pruned = df.filter(between(_MONTH, start.replace(day=1), end))
    return pruned.filter(between("report_date", start, end))


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(_MONTH, month_start("report_date"))


def _with_deleted_at(df: DataFrame, run_time: datetime | None) -> DataFrame:
    return df.withColumn("deleted_at", timestamp_literal(run_time))


def _next_month(first_of_month: date) -> date:
    return (first_of_month + timedelta(days=31)).replace(day=1)
