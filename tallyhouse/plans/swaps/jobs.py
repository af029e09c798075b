"""Entry points for the swap analysis jobs.

Jobs read the loaded mart from `store_dir`. If it is not set, they derive the required fields
directly from `landing_files` and `filing_lines`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.filings.load import FILING_REGISTRY, read_mart
from tallyhouse.plans.filings.screening import (
    get_current_filings,
    mart_rows,
    screen_filings,
)
from tallyhouse.plans.swaps import activity, consistency, networks
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table


def swap_daily_turnover(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the swaps that opened, ended or stayed open between a filer's daily filings."""
    filings, mart = _get_filings_and_mart(spark, data_dir, store_dir, ())
    return activity.compute_daily_turnover(mart, get_current_filings(filings))


def swap_notional_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sum open notional per day, asset class and currency, counting each swap once."""
    return activity.summarize_notional(
        _get_mart(spark, data_dir, store_dir, activity.NOTIONAL_FIELDS)
    )


def approx_distinct_swaps(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct swaps open on any day, per asset class and overall."""
    return activity.estimate_distinct_swaps(_get_mart(spark, data_dir, store_dir, ()))


def swap_key_collisions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find swaps reported more than once on the same day, within or across filers."""
    return consistency.find_key_collisions(_get_mart(spark, data_dir, store_dir, ()))


def filing_product_conflicts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find products with conflicting descriptions in the filings."""
    fields = ["upi", *consistency.DESCRIPTION_FIELDS]
    return consistency.find_product_conflicts(
        _get_mart(spark, data_dir, store_dir, fields)
    )


def swap_lineage_roots(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Trace each swap's lineage back to its root swap, at any depth."""
    return networks.find_lineage_roots(
        _get_mart(spark, data_dir, store_dir, networks.LINEAGE_FIELDS)
    )


def swap_party_networks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group counterparties into connected components linked by open swaps."""
    return networks.find_party_networks(
        _get_mart(spark, data_dir, store_dir, networks.PARTY_FIELDS)
    )


def _get_mart(
    spark: SparkSession, data_dir: str, store_dir: str | None, fields: Sequence[str]
) -> DataFrame:
    return _get_filings_and_mart(spark, data_dir, store_dir, fields)[1]


def _get_filings_and_mart(
    spark: SparkSession, data_dir: str, store_dir: str | None, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    if store_dir:
        store = TableStore(spark, store_dir)
        return store.read(FILING_REGISTRY), read_mart(store)
    lines = read_table(spark, data_dir, "filing_lines")
    filings = screen_filings(read_table(spark, data_dir, "landing_files"), lines)
    return filings, mart_rows(filings, lines, fields)
