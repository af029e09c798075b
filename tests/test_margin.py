"""Tests for margin report business rules and output files."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plain_sql import get_sql_statement
from tallyhouse.plans.margin import jobs, publishing
from tallyhouse.plans.margin.monthly import build_monthly_report
from tests.support import (
    csv_records,
    create_input_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

MAY = date(2024, 5, 31)
JUNE = date(2024, 6, 28)
JULY = date(2024, 7, 31)


def make_account_row(
    business_date, firm, margin_held, market="FuturesOptions", origin="Customer"
):
    return business_date, "CME", market, firm, None, origin, -Decimal(margin_held)


THREE_MONTH_ACCOUNTS = [
    make_account_row(day, "1", "1234.50", "CDS") for day in (JULY, MAY, JUNE)
]


def report_of(spark, accounts, firms=()):
    firms_df = create_input_df(spark, "firm_reference", firms)
    return build_monthly_report(
        create_input_df(spark, "margin_accounts", accounts), firms_df
    )


def test_unmatched_firms_rank_as_one_group_and_firms_with_two_names_count_twice(spark):
    accounts = [make_account_row(JUNE, firm, 10) for firm in "abcdefxyz"]
    firms = [(JUNE, "CME", firm, " ", firm) for firm in "abcdeff"]
    firms += [
        (JUNE, "CME", "a", "second name"),
        (MAY, "CME", "x", "listed in May only"),
    ]
    assert collect_sorted_rows(
        report_of(spark, accounts, firms), "fo_c", "fo_top5"
    ) == [(100, 0.7)]


def test_total_includes_futures_and_rate_swaps_only_when_both_are_present(spark):
    accounts = [make_account_row(day, "1", 1, "CDS") for day in (MAY, JUNE)]
    accounts += [
        make_account_row(day, "1", 20, origin="House") for day in (MAY, JUNE, JULY)
    ]
    accounts.append(make_account_row(JUNE, "1", 300, "IRS"))
    assert collect_sorted_rows(
        report_of(spark, accounts), "business_date", "total"
    ) == [(MAY, 1), (JUNE, 321)]


def test_current_report_is_overwritten_and_dated_reports_are_retained(spark, tmp_path):
    input_dir = write_tables(tmp_path / "data", margin_accounts=THREE_MONTH_ACCOUNTS)
    output_dir = tmp_path / "out"
    jobs.margin_monthly_report(spark, input_dir, JUNE, JUNE, str(output_dir))
    jobs.margin_monthly_report(spark, input_dir, output_dir=str(output_dir))

    header, *rows = current_report = csv_records(
        output_dir / publishing.CURRENT_REPORT_FILE
    )
    assert current_report == csv_records(output_dir / "cleared_margin_JUL2024.csv")
    assert [row[0] for row in rows] == ["05/31/2024", "06/28/2024", "07/31/2024"]
    assert dict(zip(header, rows[0], strict=True))["Customer CDS"] == "1,235"
    assert csv_records(output_dir / "cleared_margin_JUN2024.csv") == [header, rows[1]]


def test_daily_report_file_names_use_latest_month(spark, tmp_path):
    input_dir = write_tables(tmp_path / "data", margin_accounts=THREE_MONTH_ACCOUNTS)
    output_dir = tmp_path / "out"
    jobs.margin_daily_summary(spark, input_dir, end=JUNE, output_dir=str(output_dir))
    jobs.margin_origin_pivot(spark, input_dir, str(output_dir))
    assert {path.name: len(csv_records(path)) for path in output_dir.glob("*.csv")} == {
        "daily_margin_JUN2024.csv": 3,
        "margin_by_origin_JUL2024.csv": 4,
        "margin_by_origin_current.csv": 4,
    }


@pytest.mark.parametrize("job", [jobs.margin_monthly_report, jobs.margin_daily_summary])
def test_date_range_without_rows_writes_no_files(spark, small_dir, tmp_path, job):
    assert job(spark, small_dir, date(2030, 1, 1), None, str(tmp_path)).isEmpty()
    assert not list(tmp_path.iterdir())


def test_history_append_is_idempotent_after_interrupted_run(
    spark, store, tmp_path, monkeypatch
):
    input_dir = write_tables(tmp_path / "data", margin_accounts=THREE_MONTH_ACCOUNTS)

    def append_history(run_date, dir_name):
        history_df = jobs.margin_history_append(
            spark, input_dir, run_date, store.root, str(tmp_path / dir_name)
        )
        return collect_sorted_rows(history_df, "business_date", "appended")

    def raise_interrupted(*_):
        raise InterruptedError

    assert append_history(date(2024, 6, 30), "first") == [(MAY, True)]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(publishing, "publish_csv", raise_interrupted)
        append_history(date(2024, 8, 1), "stopped")
    assert publishing.read_history(store).count() == 1

    expected = [(MAY, False), (JUNE, True), (JULY, True)]
    assert append_history(date(2024, 8, 1), "second") == expected
    assert len(csv_records(tmp_path / "second/cleared_margin_JUL2024.csv")) == 4
    assert append_history(date(2024, 8, 31), "idle") == expected
    assert not (tmp_path / "idle").exists()


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    amounts = defaultdict(list)
    statement = f"SELECT business_date, market, held FROM ({get_sql_statement('reportable')}) ORDER BY held"
    for day, market, amount in run_sql(input_dir, statement)[1]:
        amounts[day.replace(day=1), market].append(amount)

    actual = collect_sorted_rows(jobs.approx_margin_quantiles(spark, input_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(values)) for key, values in amounts.items()
    )
    for month, market, row_count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank
                for rank, amount in enumerate(amounts[month, market], 1)
                if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * row_count) for rank in ranks)
                <= 0.005 * row_count + 1
            )
