"""Publish the margin reports and maintain the month-end history table."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import next_month_start
from tallyhouse.functions.display import (
    day_label,
    month_label,
    percentage,
    whole_amount,
)
from tallyhouse.plans.margin.monthly import build_monthly_report
from tallyhouse.sources.reports import publish_csv, read_csv
from tallyhouse.sources.scratch import materialize_with_metrics
from tallyhouse.sources.store import TableStore

HISTORY_TABLE = "margin_history"
CURRENT_REPORT_FILE = "cleared_margin_current.csv"

# Published column -> (source column, formatter, header label).
_REPORT_LAYOUT = {
    "business_date": ("business_date", day_label, "Business Date"),
    "month_label": ("business_date", month_label, "Month"),
    "total": ("total", whole_amount, "Total"),
    "futures": ("futures", whole_amount, "Futures"),
    "cds": ("cds", whole_amount, "CDS"),
    "irs": ("irs", whole_amount, "IRS"),
    "customer_futures": ("fo_c", whole_amount, "Customer Futures"),
    "house_futures": ("fo_h", whole_amount, "House Futures"),
    "customer_cds": ("cds_c", whole_amount, "Customer CDS"),
    "house_cds": ("cds_h", whole_amount, "House CDS"),
    "customer_irs": ("irs_c", whole_amount, "Customer IRS"),
    "house_irs": ("irs_h", whole_amount, "House IRS"),
    "pct_futures": ("fo_top5", percentage, "Top5 % Futures"),
    "pct_swaps": ("swaps_top5", percentage, "Top5 % Swaps"),
    "pct_total": ("total_top5", percentage, "Top5 % Total"),
}


def publish_report(report: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the formatted report to a CSV named after its latest month and to the current file.

    Returns the materialized report and the rows read back from the current file. An empty report
    is not written.
    """
    report, month = _materialize_with_last_month(report)
    formatted = _sort_by_date(report).select(
        *(
            formatter(F.col(source)).alias(name)
            for name, (source, formatter, _) in _REPORT_LAYOUT.items()
        )
    )
    if month is None:
        return report, formatted
    labelled = formatted.toDF(*(label for _, _, label in _REPORT_LAYOUT.values()))
    publish_csv(
        labelled, output_dir, [f"cleared_margin_{month}.csv", CURRENT_REPORT_FILE]
    )
    published_report = read_csv(
        report.sparkSession, f"{output_dir}/{CURRENT_REPORT_FILE}", labelled.schema
    )
    return report, published_report.toDF(*_REPORT_LAYOUT)


def publish_daily(
    report: DataFrame, output_dir: str, names: Sequence[str]
) -> DataFrame:
    """Write a daily report if non-empty and return it. `{month}` in `names` is its latest month."""
    report, month = _materialize_with_last_month(report)
    if month is not None:
        publish_csv(
            _sort_by_date(report),
            output_dir,
            [name.format(month=month) for name in names],
        )
    return report


def import_history(store: TableStore, report: DataFrame) -> None:
    """Initialize the history table from external report rows, replacing any existing contents."""
    with store.commit() as commit:
        commit.replace(HISTORY_TABLE, report.withColumn("appended", F.lit(False)))


def read_history(store: TableStore) -> DataFrame:
    """Read history rows with a non-null date. `appended` flags rows from the latest append."""
    return store.read(HISTORY_TABLE).filter(F.isnotnull("business_date"))


def append_due_months(
    store: TableStore,
    accounts: DataFrame,
    firms: DataFrame,
    today: date,
    output_dir: str,
) -> DataFrame:
    """Append months after the latest stored month and before today's, and return the history.

    Only dates in that range are read, and nothing is written if they produce no rows. The CSVs are
    published before the commit, so if a run fails between the two, a retry repeats both.
    """
    start = None
    end = today.replace(day=1) - timedelta(days=1)
    if store.has(HISTORY_TABLE):
        history = read_history(store)
        start = history.agg(next_month_start(F.max("business_date"))).first()[0]
        if start is not None and start > end:
            return history
    new_rows, metrics = materialize_with_metrics(
        build_monthly_report(accounts, firms, start, end).withColumn(
            "appended", F.lit(True)
        ),
        rows=F.count("*"),
    )
    history = read_history(store) if store.has(HISTORY_TABLE) else new_rows.limit(0)
    if metrics["rows"]:
        with store.commit() as commit:
            existing_rows = history.withColumn("appended", F.lit(False))
            history = commit.replace(HISTORY_TABLE, existing_rows.unionByName(new_rows))
            publish_report(history, output_dir)
    return history


def _materialize_with_last_month(report: DataFrame) -> tuple[DataFrame, str | None]:
    report, metrics = materialize_with_metrics(
        report, month=month_label(F.max("business_date"))
    )
    return report, metrics["month"]


def _sort_by_date(report: DataFrame) -> DataFrame:
    """Sort in a single partition, which is safe because reports have one or two rows per date."""
    return report.coalesce(1).sortWithinPartitions(*report.columns[:2])
