"""Tests for archive cleanup logging, failure handling and restarts."""

from datetime import date

import pytest

from tallyhouse.plans.archive import cleanup, jobs
from tallyhouse.plans.archive.cleanup import CleanupFailed, Grain, clean_archive
from tallyhouse.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    create_input_df,
    collect_sorted_rows,
    run_sql,
)

DAYS = [date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 2)]
# Day 1 has IDs 10 and 11, day 2 is empty, day 3 has IDs 30 to 33, and day 4 has IDs 40 and 41.
IDS = [10, 11, 30, 31, 32, 33, 40, 41]
DUPLICATE_ROWS = [
    {"id": row_id, "report_date": DAYS[row_id // 10 - 1]} for row_id in IDS
]


@pytest.fixture
def archive(spark, store):
    cleanup.add_to_archive(
        store, create_input_df(spark, "future_archive", DUPLICATE_ROWS)
    )
    return store


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df, "id")]


def read_run_log(store):
    log_df = cleanup.read_run_log(store)
    return collect_sorted_rows(
        log_df, "log_id", "run_no", "report_date", "status", "duplicates_found"
    )


def test_dedup_is_idempotent_and_deletion_log_restores_input(spark, awkward_dir, store):
    for _ in range(2):
        jobs.option_archive_dedup(spark, awkward_dir, store_dir=store.root)
    deleted_counts = [
        sum(entry[-1] for entry in read_run_log(store) if entry[1] == run_no)
        for run_no in (1, 2)
    ]
    assert deleted_counts == [cleanup.read_deletion_log(store).count(), 0]
    assert deleted_counts[0] > 0

    cleanup.restore_deleted(store, jobs.YEAR_START, jobs.YEAR_END)
    original_df = read_table(spark, awkward_dir, "option_archive")
    assert collect_sorted_rows(cleanup.read_archive(store)) == collect_sorted_rows(
        original_df
    )
    assert cleanup.read_deletion_log(store).isEmpty()


@pytest.mark.parametrize(
    ("grain", "lost"), [(Grain.DAY, [40]), (Grain.MONTH, [30, 31, 32, 40])]
)
def test_only_monthly_grain_expands_date_range(archive, grain, lost):
    clean_archive(archive, DAYS[3], DAYS[3], grain)
    assert ids(cleanup.read_deletion_log(archive)) == lost
    assert len(ids(cleanup.read_archive(archive))) == len(DUPLICATE_ROWS) - len(lost)


@pytest.mark.parametrize("span", [(None, DAYS[3]), (DAYS[0], None), (DAYS[3], DAYS[0])])
def test_missing_or_empty_date_range_is_noop(archive, span):
    clean_archive(archive, *span, Grain.DAY)
    assert read_run_log(archive) == []
    assert len(ids(cleanup.read_archive(archive))) == len(DUPLICATE_ROWS)


def test_rejected_day_is_rolled_back_logged_and_resumed(archive):
    with pytest.raises(CleanupFailed, match="3 rows would be deleted"):
        clean_archive(
            archive, DAYS[0], DAYS[3], Grain.DAY, approve=cleanup.limit_deletions(2)
        )
    assert ids(cleanup.read_archive(archive)) == [11, 30, 31, 32, 33, 40, 41]
    assert ids(cleanup.read_deletion_log(archive)) == [10]

    clean_archive(archive, DAYS[0], DAYS[3], Grain.DAY, resume=True)
    assert ids(cleanup.read_archive(archive)) == [11, 33, 41]
    assert ids(cleanup.read_deletion_log(archive)) == [10, 30, 31, 32, 40]
    assert read_run_log(archive) == [
        (1, 1, DAYS[0], "Success", 1),
        (2, 1, DAYS[1], "Success", 0),
        (3, 1, DAYS[2], "Failed", None),
        (4, 2, DAYS[2], "Success", 3),
        (5, 2, DAYS[3], "Success", 1),
    ]


def test_corrupt_partition_is_reported_and_earlier_months_are_committed(
    archive, tmp_path
):
    for part_file in tmp_path.rglob("report_month=2024-02-01/*.parquet"):
        # Simulate a corrupt Parquet file.
        part_file.write_bytes(b"not Parquet")
    with pytest.raises(CleanupFailed) as exc_info:
        clean_archive(archive, DAYS[0], date(2024, 3, 1), Grain.MONTH)
    assert exc_info.value.period.first == date(2024, 2, 1)
    assert [entry[3:] for entry in read_run_log(archive)] == [
        ("Success", 1),
        ("Failed", None),
    ]
    assert ids(cleanup.read_deletion_log(archive)) == [10]


def test_rewrites_only_partitions_with_deletions(spark, archive):
    unique_row_df = create_input_df(
        spark, "future_archive", [{"id": 99, "report_date": date(2024, 3, 1)}]
    )
    cleanup.add_to_archive(archive, unique_row_df)
    file_snapshots = [set(cleanup.read_archive(archive).inputFiles())]
    for _ in range(2):
        cleanup.add_to_archive(
            archive, create_input_df(spark, "future_archive", DUPLICATE_ROWS)
        )
        clean_archive(archive, DAYS[0], date(2024, 3, 1), Grain.MONTH)
        file_snapshots.append(set(cleanup.read_archive(archive).inputFiles()))
    assert [path.split("/")[-2] for path in file_snapshots[0] & file_snapshots[1]] == [
        "report_month=2024-03-01"
    ]
    assert file_snapshots[2] == file_snapshots[1]
    assert ids(cleanup.read_archive(archive)) == [11, 33, 41, 99]


def test_killed_run_preserves_committed_months(archive, monkeypatch):
    original_draft = archive.draft

    def exit_on_february_write(name, df, *partitions):
        if not df.filter("month(report_date) = 2").isEmpty():
            raise SystemExit
        return original_draft(name, df, *partitions)

    monkeypatch.setattr(archive, "draft", exit_on_february_write)
    with pytest.raises(SystemExit):
        clean_archive(archive, DAYS[0], DAYS[3], Grain.MONTH)
    assert [entry[3:] for entry in read_run_log(archive)] == [("Success", 1)]
    assert ids(cleanup.read_deletion_log(archive)) == [10]


def test_restore_is_idempotent_and_incremental(archive):
    clean_archive(archive, DAYS[0], DAYS[3], Grain.DAY)
    for date_range in ((None, DAYS[3]), (DAYS[0], DAYS[2]), (DAYS[0], DAYS[2])):
        cleanup.restore_deleted(archive, *date_range)
    archive_df = cleanup.read_archive(archive, with_restored=True)
    assert ids(archive_df.filter("restored")) == [10, 30, 31, 32]
    assert ids(cleanup.read_deletion_log(archive)) == [40]
    cleanup.restore_deleted(archive, DAYS[3], DAYS[3])
    assert ids(cleanup.read_archive(archive)) == IDS


def test_run_log_records_count_and_timestamps_for_every_month(spark, data_dir):
    log_df = jobs.option_dedup_run_log(spark, data_dir)
    timestamp_columns = ["execution_start", "execution_end"]
    assert_matches_sql(
        log_df.drop(*timestamp_columns), data_dir, "monthly_option_duplicates"
    )
    assert all(
        start <= end for start, end in collect_sorted_rows(log_df, *timestamp_columns)
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_duplicate_estimate_is_within_three_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    count_queries = (
        f"""SELECT '{name}', date_trunc('month', report_date)::date, sum(copies), count(*)
        FROM (SELECT * EXCLUDE (id), count(*) AS copies FROM {name}_archive GROUP BY ALL)
        GROUP BY ALL"""
        for name in ("option", "future")
    )
    exact_counts = {
        row[:2]: row[2:]
        for row in run_sql(input_dir, " UNION ALL ".join(count_queries))[1]
    }
    estimates = collect_sorted_rows(jobs.approx_duplicate_estimate(spark, input_dir))
    assert len(estimates) == len(exact_counts)
    for name, month, total, approx_distinct, approx_duplicates in estimates:
        exact_total, exact_distinct = exact_counts[name, month]
        assert (
            total
            == exact_total
            == approx_distinct + approx_duplicates
            >= approx_distinct
        )
        assert abs(approx_distinct - exact_distinct) <= max(0.03 * exact_distinct, 2)
