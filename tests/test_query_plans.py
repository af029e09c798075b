"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

from tallyhouse.operators.duplicates import deduplicate
from tallyhouse.plans.filings.layout import SWAP_FORMAT
from tallyhouse.plans.filings.lines import build_staged_rows
from tallyhouse.plans.inventory import jobs as inventory
from tallyhouse.plans.margin.daily import build_daily_summary, get_top_accounts
from tallyhouse.plans.quality import jobs as quality
from tallyhouse.sources.tables import create_local_df, read_table
from tests.support import get_physical_plan


def test_daily_summary_pushes_down_date_filter_and_prunes_columns(spark, small_dir):
    plan = get_physical_plan(
        build_daily_summary(
            read_table(spark, small_dir, "margin_accounts"), date(2024, 6, 1)
        )
    )
    scans = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*)", plan)
    assert scans
    for pushed_filters, read_schema in scans:
        assert "GreaterThanOrEqual(reportingdate,2024-06-01)" in pushed_filters
        assert "firmname" not in read_schema


def test_top_n_applies_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(
        get_top_accounts(read_table(spark, small_dir, "margin_accounts"))
    )
    assert "row_number(), 5, Partial" in plan
    assert "TakeOrderedAndProject" in get_physical_plan(
        inventory.newest_failed_runs(spark, small_dir)
    )


def test_deduplicate_uses_partial_aggregation_before_shuffle(spark, small_dir):
    plan = get_physical_plan(
        deduplicate(read_table(spark, small_dir, "option_archive"))
    )
    assert "partial_max(id" in plan
    assert "Window" not in plan


def test_filing_lines_are_split_once_and_never_shuffled(spark, small_dir):
    filings_df = create_local_df(
        spark, [(1, 278), (5, 216)], "file_id long, layout int"
    )
    plan = get_physical_plan(
        build_staged_rows(
            filings_df, read_table(spark, small_dir, "filing_lines"), SWAP_FORMAT
        )
    )
    assert plan.count("split(line_text") == 1
    assert "In(file_id, [1,5])" in plan
    assert not re.search(r"\bExchange|Python", plan)


def test_all_column_rules_share_one_scan(spark, small_dir):
    for check in (quality.column_rules_check, quality.column_rules_strict_check):
        assert get_physical_plan(check(spark, small_dir)).count("ReadSchema") == 1
