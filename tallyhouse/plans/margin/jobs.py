"""Entry points for the margin jobs, which read `margin_accounts` and `firm_reference`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import utc_now
from tallyhouse.plans.margin import controls, daily, firms, monthly, publishing
from tallyhouse.sources.reports import resolve_report_folder
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table


def margin_monthly_report(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute and publish month-end margin by market and origin, with top-five concentration."""
    report = monthly.build_monthly_report(
        *_read_accounts_and_firms(spark, data_dir), start, end
    )
    report, _ = publishing.publish_report(
        report, resolve_report_folder(spark, output_dir)
    )
    return report


def margin_report_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the month-end report and return the formatted rows of the current report file."""
    report = monthly.build_monthly_report(*_read_accounts_and_firms(spark, data_dir))
    _, published_report = publishing.publish_report(
        report, resolve_report_folder(spark, output_dir)
    )
    return published_report


def margin_history_append(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append newly completed months to the history table and publish it."""
    return publishing.append_due_months(
        TableStore(spark, store_dir),
        *_read_accounts_and_firms(spark, data_dir),
        today or utc_now().date(),
        resolve_report_folder(spark, output_dir),
    )


def margin_group_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all firm groups by their customer margin at each month-end."""
    return monthly.rank_firm_groups(*_read_accounts_and_firms(spark, data_dir))


def margin_daily_summary(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute and publish margin totals per weekday, with the top five accounts' share."""
    summary = daily.build_daily_summary(_read_accounts(spark, data_dir), start, end)
    file_names = ["daily_margin_{month}.csv"]
    return publishing.publish_daily(
        summary, resolve_report_folder(spark, output_dir), file_names
    )


def margin_origin_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish margin per weekday and segment, pivoted into customer and house columns."""
    pivot = daily.pivot_by_origin(_read_accounts(spark, data_dir))
    file_names = ["margin_by_origin_{month}.csv", "margin_by_origin_current.csv"]
    return publishing.publish_daily(
        pivot, resolve_report_folder(spark, output_dir), file_names
    )


def margin_top_firms(
    spark: SparkSession, data_dir: str, n: int = monthly.NUM_TOP_FIRMS
) -> DataFrame:
    """List the top `n` firms by margin per weekday and segment."""
    return daily.get_top_firms(_read_accounts(spark, data_dir), n)


def margin_top_accounts(
    spark: SparkSession, data_dir: str, n: int = monthly.NUM_TOP_FIRMS
) -> DataFrame:
    """List the top `n` accounts by margin per date and market."""
    return daily.get_top_accounts(_read_accounts(spark, data_dir), n)


def margin_market_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reportable rows per date, market and clearing house."""
    return controls.compute_market_frequency(_read_accounts(spark, data_dir))


def margin_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weekdays on which a clearing house has no reportable rows."""
    return controls.compute_calendar_coverage(_read_accounts(spark, data_dir))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate account margin quantiles per month and market, to set range check thresholds."""
    return controls.estimate_margin_quantiles(_read_accounts(spark, data_dir))


def margin_unmatched_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List month-end margin with a null group name because the member is not in the snapshot."""
    return firms.find_unmatched_firms(*_read_accounts_and_firms(spark, data_dir))


def firm_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose margin is double-counted because they have multiple group names."""
    return firms.find_name_conflicts(*_read_accounts_and_firms(spark, data_dir))


def firm_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a legal name for each unmatched member using fuzzy matching."""
    return firms.suggest_legal_names(*_read_accounts_and_firms(spark, data_dir))


def firm_parent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each member's group name from the firm snapshots."""
    return firms.build_parent_history(read_table(spark, data_dir, "firm_reference"))


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "margin_accounts")


def _read_accounts_and_firms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_accounts(spark, data_dir), read_table(
        spark, data_dir, "firm_reference"
    )
