"""Tests for loading filings. All filings here are synthetic, including the malformed lines."""

import gzip
import json
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pyarrow.parquet
import pytest

from tallyhouse.plain_sql import get_sql_statement
from tallyhouse.plans.filings import archive, jobs, load, steps
from tallyhouse.plans.filings.load import Slices, load_filings, read_mart
from tallyhouse.plans.filings.screening import screen_filings
from tallyhouse.plans.filings.settings import Notice
from tallyhouse.plans.swaps import jobs as swaps
from tallyhouse.sources import filesystem
from tests.deliveries import (
    FIELD_NAMES,
    MINIMAL_FILING_SETTINGS,
    Deliveries,
    make_swap_line,
)
from tests.support import (
    assert_matches_sql,
    create_input_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

DAY = date(2024, 11, 25)


def read_swaps_from_live_files(store, table_name):
    """Return the sorted UTIs in the table's live Parquet files, read directly with PyArrow."""
    paths = (
        path.removeprefix("file://") for path in store.read(table_name).inputFiles()
    )
    files = map(pyarrow.parquet.ParquetFile, paths)
    return sorted(
        uti for file in files for uti in file.read(["uti"])["uti"].to_pylist()
    )


def test_layout_fields_match_sample_headers(data_dir):
    _, headers = run_sql(
        data_dir, "SELECT lower(line_text) FROM filing_lines WHERE line_no = 1"
    )
    assert len(FIELD_NAMES) == 278
    assert ("|".join(FIELD_NAMES),) in headers


def test_gzip_load_casts_and_truncates_fields_and_builds_record_key(
    spark, store, tmp_path
):
    files = Deliveries()
    line = make_swap_line(
        uti=" u" * 30,
        cp1='"a|""b"""',
        exects="2024-01-02 03:04:05",
        valuamt="-1.50",
        dsbgrp="g",
    )
    files.filing("IR_A_20241125", line, "too|short")
    gzip_path = tmp_path / "unpacked/1.gz"
    gzip_path.parent.mkdir(parents=True)
    gzip_path.write_bytes(
        gzip.compress("\n".join(row[2] for row in files.lines).encode())
    )
    input_dir = write_tables(tmp_path / "data", landing_files=files.arrivals)
    jobs.filing_mart_load(
        spark, input_dir, str(tmp_path / "unpacked"), store_dir=store.root
    )

    (row,) = read_mart(store, "IR").toArrow().to_pylist()
    assert {name: row[name] for name in FIELD_NAMES if row[name] is not None} == {
        "uti": " u" * 26,
        "cp1": 'a|"b"',
        "exects": datetime(2024, 1, 2, 3, 4, 5),
        "valuamt": Decimal("-1.5"),
        "dsbgrp": "g",
    }
    assert (
        row["record_key"] == md5(b'2024-01-02 03:04:05A|"B"U' + b" U" * 29).hexdigest()
    )
    assert read_mart(store, "FX").isEmpty()
    assert collect_sorted_rows(store.read(steps.QUARANTINE)) == [
        (1, 2, "field_count", "too|short", DAY)
    ]


def test_slices_follow_arrival_order_regardless_of_load_order(spark, store):
    files = Deliveries()
    files.narrow_filing("IR_A_20241125", "old", hour=1)
    files.narrow_filing("IR_A_20241125", "new", hour=2)
    files.narrow_filing("IR_B_20241125", "withdrawn")
    files.narrow_filing("IR_B_20241125")
    files.add("filings/SDROS_IR_A_20241125.zip", "wrong|header", "lost|line")

    def load_and_collect_utis(*file_ids):
        load_filings(store, *files.frames(spark, *file_ids), MINIMAL_FILING_SETTINGS)
        return collect_sorted_rows(read_mart(store), "uti")

    assert load_and_collect_utis(2, 3) == [("new",), ("withdrawn",)]
    assert load_and_collect_utis(1, 2, 4, 5) == [("new",)]
    assert load_and_collect_utis() == [("new",)]
    for table_name in (steps.STAGE, steps.MART):
        assert read_swaps_from_live_files(store, table_name) == ["new"]


def test_resubmitted_filing_rewrites_only_its_partition(spark, store):
    files = Deliveries()
    for name in ("IR_A_20241125", "IR_B_20241125", "IR_A_20241126", "FX_A_20241125"):
        files.narrow_filing(name, name)
    load_filings(store, *files.frames(spark), MINIMAL_FILING_SETTINGS)
    original_paths = set(read_mart(store).inputFiles())
    files.narrow_filing("IR_A_20241125", "again")
    load_filings(store, *files.frames(spark), MINIMAL_FILING_SETTINGS)
    replaced_paths = original_paths - set(read_mart(store).inputFiles())
    assert all("asset_class=IR/file_date=2024-11-25" in path for path in replaced_paths)
    expected_utis = ["FX_A_20241125", "IR_A_20241126", "IR_B_20241125", "again"]
    assert read_swaps_from_live_files(store, steps.MART) == expected_utis


def test_load_is_atomic_and_idempotent(spark, store, monkeypatch):
    files = Deliveries()
    files.narrow_filing("IR_A_20241125", "first", "bad|line")
    files.narrow_filing("IR_A_20241125", "first", "second", "bad|line")

    def interrupt_load(*_):
        raise InterruptedError

    load_filings(store, *files.frames(spark, 1), settings=MINIMAL_FILING_SETTINGS)
    with pytest.raises(InterruptedError), monkeypatch.context() as patch:
        patch.setattr(steps, "write_file_audit", interrupt_load)
        load_filings(store, *files.frames(spark), MINIMAL_FILING_SETTINGS)
    assert collect_sorted_rows(read_mart(store), "file_id") == [(1,)]
    for _ in range(2):
        load_filings(store, *files.frames(spark), settings=MINIMAL_FILING_SETTINGS)

    row_counts = dict(collect_sorted_rows(load.count_table_rows(store)))
    audit_ids = set(collect_sorted_rows(store.read(steps.FILE_AUDIT), "audit_id"))
    assert row_counts.pop(steps.FILE_AUDIT) == len(audit_ids) == 4
    assert set(row_counts.values()) == {2}
    assert collect_sorted_rows(store.read(steps.PRODUCTS), "upi", "file_id") == [
        ("first", 1),
        ("second", 2),
    ]


def test_rejects_entire_filing_over_error_threshold(spark, store):
    settings = replace(
        MINIMAL_FILING_SETTINGS,
        max_bad_lines=2,
        failure=Notice("No", "{file_name}: {errors}"),
    )
    files = Deliveries()
    files.narrow_filing("IR_A_20241125", "kept", *["bad|line"] * 2)
    files.narrow_filing("IR_A_20241125", "refused", *["bad|line"] * 3)
    load_filings(store, *files.frames(spark), settings=settings)

    faults = collect_sorted_rows(
        screen_filings(*files.frames(spark), settings), "file_id", "fault"
    )
    assert faults == [(1, None), (2, "too_many_errors")]
    reconciliation_df = load.reconcile_counts(store)
    assert collect_sorted_rows(
        reconciliation_df, "outcome", "good_lines", "mart_rows", "balanced"
    ) == [
        ("current", 1, 1, True),
        ("too_many_errors", 1, 0, True),
    ]
    assert store.read(steps.ERROR_LOG).count() == 5
    reason_counts_df = store.read(steps.QUARANTINE).groupBy("reason").count()
    assert collect_sorted_rows(reason_counts_df) == [
        ("field_count", 2),
        ("too_many_errors", 4),
    ]
    expected_notification = (2, False, "No", "SDROS_IR_A_20241125.zip: too_many_errors")
    assert collect_sorted_rows(store.read(steps.OUTBOX))[1] == expected_notification


def test_default_error_threshold_is_100k_bad_lines(spark):
    files = Deliveries()
    for bad_line_count in (100_000, 100_001):
        files.filing("IR_A_20241125", make_swap_line(), *[""] * bad_line_count)
    faults = collect_sorted_rows(
        screen_filings(*files.frames(spark)), "file_id", "fault"
    )
    assert faults == [(1, None), (2, "too_many_errors")]


def test_purged_slice_stays_empty_until_resubmitted(spark, store, monkeypatch):
    files = Deliveries()
    for filer, uti in [
        ("A", "superseded"),
        ("A", "purged"),
        ("B", "other"),
        ("A", "resent"),
    ]:
        files.narrow_filing(f"IR_{filer}_20241125", uti)
    load_filings(store, *files.frames(spark, 1, 2, 3), MINIMAL_FILING_SETTINGS)
    purge_filters = [Slices(date(2024, 11, 25), filer="A"), Slices(date(2030, 1, 1))]
    for rows_before in (1, 0):
        purge_counts = collect_sorted_rows(
            load.purge_slices(store, purge_filters),
            "filer",
            "rows_before",
            "rows_after",
        )
        assert purge_counts == [("A", rows_before, 0), ("B", 1, 1)]
    assert store.read(load.PURGE_LOG).count() == 1
    for table_name in (steps.STAGE, steps.MART):
        assert read_swaps_from_live_files(store, table_name) == ["other"]
    assert collect_sorted_rows(
        load.reconcile_counts(store).filter("NOT balanced"), "file_id"
    ) == [(2,)]

    load_filings(store, *files.frames(spark), MINIMAL_FILING_SETTINGS)
    assert collect_sorted_rows(read_mart(store), "uti") == [("other",), ("resent",)]

    with monkeypatch.context() as other_app_patch:
        other_app_patch.setattr(filesystem, "_own_folders", set())
        assert len(load.vacuum_storage(store)) >= 2
        assert ("purged",) in collect_sorted_rows(
            store.read_all_files(steps.MART), "uti"
        )
    assert load.vacuum_storage(store) == []
    assert collect_sorted_rows(
        load.get_storage_usage(store), "file_id", "state", "stage_rows", "mart_rows"
    ) == [
        (1, "superseded", 0, 0),
        (2, "withdrawn", 0, 0),
        (3, "current", 1, 1),
        (4, "current", 1, 1),
    ]


def test_quarantine_reload_is_idempotent_and_limited_to_current_filings(spark, store):
    files = Deliveries()
    files.narrow_filing("IR_A_20241125", "old|line")
    files.narrow_filing("IR_A_20241125", "good", "first|bad", "second|bad")
    load_filings(store, *files.frames(spark), MINIMAL_FILING_SETTINGS)
    corrections = [
        (1, 2, "superseded"),
        (2, 2, "loaded"),
        (2, 3, "mended"),
        (2, 3, "too"),
        (2, 4, "b|ad"),
    ]
    corrections_df = create_input_df(
        spark, "filing_lines", [(*key, f"|||||{uti}||") for *key, uti in corrections]
    )
    for _ in range(2):
        load.reload_quarantine(store, corrections_df, MINIMAL_FILING_SETTINGS)

    assert collect_sorted_rows(load.read_line_destinations(store, ["uti"])) == [
        (1, 2, "quarantine", False, None),
        (2, 2, "mart", False, "good"),
        (2, 3, "mart", True, "mended"),
        (2, 4, "quarantine", False, None),
    ]
    assert read_swaps_from_live_files(store, steps.STAGE) == ["good", "mended"]
    audit_df = store.read(steps.FILE_AUDIT).filter("entry = 'child'")
    assert collect_sorted_rows(
        audit_df, "expected_record_count", "actual_record_count"
    ) == [(0, 0), (2, 2)]
    assert load.reconcile_counts(store).filter("NOT balanced").isEmpty()
    assert store.read(steps.ERROR_LOG).count() == 3


def test_error_log_records_column_length(spark, store):
    files = Deliveries()
    files.add("filings/SDROS_IR_A_20241125.zip", "|" * 7, "|noon|||||today|")
    load_filings(store, *files.frames(spark), MINIMAL_FILING_SETTINGS)
    logged_errors = collect_sorted_rows(
        store.read(steps.ERROR_LOG), "column_name", "column_length", "raw_value"
    )
    assert logged_errors == [("exects", 19, "noon"), ("rptdt", 10, "today")]


def test_audit_and_analytics_on_loaded_store_match_reference_sql(
    spark, awkward_dir, store
):
    audit_df = jobs.filing_file_audit(spark, awkward_dir, store.root)
    audit_without_ids_df = audit_df.drop("audit_id", "parent_audit_id")
    assert_matches_sql(audit_without_ids_df, awkward_dir, "filing_audit_entries")
    child_entries = collect_sorted_rows(
        audit_df.filter("entry = 'child'"), "file_id", "parent_audit_id"
    )
    assert child_entries == collect_sorted_rows(
        audit_df.filter("parent_audit_id IS NULL"), "file_id", "audit_id"
    )
    assert len(set(collect_sorted_rows(audit_df, "audit_id"))) == 2 * len(child_entries)

    for job in (
        swaps.swap_daily_turnover,
        swaps.swap_notional_summary,
        jobs.filing_new_products,
    ):
        assert_matches_sql(
            job(spark, awkward_dir, store.root), awkward_dir, job.__name__
        )


def test_writes_manifests_and_reports_invalid_file_names(spark, tmp_path):
    files = Deliveries()
    files.filing("fx_r1_20241125")
    files.add("filings/notes.txt")
    input_dir = write_tables(tmp_path / "data", landing_files=files.arrivals)
    for _ in range(2):
        jobs.filing_arrival_manifest(spark, input_dir, str(tmp_path))

    def read_json_records(subdir):
        part_files = (tmp_path / subdir).glob("*.json")
        return [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_text().splitlines()
        ]

    (manifest,), (error,) = read_json_records("manifests"), read_json_records("errors")
    assert manifest["target_table"] == "os_fx"
    assert manifest["processing_file"] == "s3://staging/sdros/SDROS_FX_R1_20241125.GZ"
    assert manifest["source"]["object_key"] == "filings/in/SDROS_fx_r1_20241125.zip"
    assert error["file_name"] == "notes.txt"


def test_archives_every_line_exactly_once(spark, store, tmp_path):
    files = Deliveries()
    for filer in ("007", "007", "..", ""):
        files.narrow_filing(f"XX_{filer}_20241125", "swap", "bad|line")
    archive.archive_filings(store, *files.frames(spark, 1, 3))
    archive.archive_filings(store, *files.frames(spark))
    archived_df = store.read(archive.ARCHIVED_LINES)
    assert (
        collect_sorted_rows(archived_df, "file_id", "line_no", "line_text")
        == files.lines
    )
    assert (
        len({partition_dir.name for partition_dir in tmp_path.rglob("folder=*")}) == 3
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_distinct_swap_estimate_is_within_five_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact_counts = sorted(run_sql(input_dir, get_sql_statement("distinct_swaps"))[1])
    for actual_row, (*expected_fields, exact_distinct) in zip(
        collect_sorted_rows(swaps.approx_distinct_swaps(spark, input_dir)),
        exact_counts,
        strict=True,
    ):
        assert list(actual_row[:2]) == expected_fields
        assert abs(actual_row[2] - exact_distinct) <= max(0.05 * exact_distinct, 2)
