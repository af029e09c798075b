"""Daily margin reports. These do not depend on firm snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import money_sum, null_to_zero, safe_divide, sum_top_n
from tallyhouse.functions.dates import in_date_range, is_weekday
from tallyhouse.operators.ranking import top_n
from tallyhouse.plans.margin.accounts import (
    CUSTOMER,
    FUTURES,
    HOUSE,
    HOUSES,
    normalize_accounts,
    sum_held_margin,
    get_reportable_rows,
)
from tallyhouse.plans.margin.monthly import NUM_TOP_FIRMS

# The daily reports exclude these markets for this house, and cover all markets for the others.
_PARTLY_COVERED_HOUSE = "LCHLTD"
_PARTLY_COVERED_EXCLUDED_MARKETS = (FUTURES, "FX")
_FULLY_COVERED_HOUSES = [house for house in HOUSES if house != _PARTLY_COVERED_HOUSE]


def build_daily_summary(
    accounts: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Compute futures, swaps and total margin per weekday, and the top five accounts' share of each.

    Amounts of any sign are included, and a share is 0 unless its total is positive.
    """
    is_excluded = (
        F.col("market").isin(*_PARTLY_COVERED_EXCLUDED_MARKETS).eqNullSafe(True)
    )
    is_covered = F.col("house").isin(_FULLY_COVERED_HOUSES) | (
        (F.col("house") == _PARTLY_COVERED_HOUSE) & ~is_excluded
    )
    covered_rows = normalize_accounts(accounts).filter(
        is_covered
        & is_weekday("business_date")
        & in_date_range("business_date", start, end)
    )
    held = F.col("held")
    measures = {
        ("total_futures", "fo_top5"): F.when(F.col("segment") == "FO", held),
        ("total_swaps", "swaps_top5"): F.when(F.col("segment") == "Swaps", held),
        ("total_margin", "total_top5"): held,
    }
    totals = covered_rows.groupBy("business_date").agg(
        *(
            null_to_zero(money_sum(amount)).alias(total_col)
            for (total_col, _), amount in measures.items()
        )
    )
    # A day's top N accounts are a subset of its per-segment top N accounts.
    candidates = top_n(
        covered_rows, ["business_date", "segment"], [held.desc()], NUM_TOP_FIRMS
    )
    top_totals = candidates.groupBy("business_date").agg(
        *(
            sum_top_n(amount, NUM_TOP_FIRMS).alias(top_col)
            for (_, top_col), amount in measures.items()
        )
    )
    return totals.join(top_totals, "business_date").withColumns(
        {
            top_col: F.when(
                F.col(total_col) > 0, safe_divide(F.col(top_col), F.col(total_col))
            ).otherwise(0.0)
            for total_col, top_col in measures
        }
    )


def compute_daily_totals(accounts: DataFrame) -> DataFrame:
    """Sum reportable margin per date and market, by origin. Accepts batch or streaming input."""
    return (
        get_reportable_rows(accounts)
        .groupBy("business_date", "market")
        .agg(
            F.count("*").alias("account_rows"),
            sum_held_margin(CUSTOMER).alias("customer_margin"),
            sum_held_margin(HOUSE).alias("house_margin"),
            money_sum("held").alias("total_margin"),
        )
    )


def pivot_by_origin(accounts: DataFrame) -> DataFrame:
    """Sum margin per weekday and segment, pivoted into customer and house columns."""
    return (
        _get_segment_rows(accounts)
        .groupBy("business_date", "segment")
        .agg(
            null_to_zero(sum_held_margin(CUSTOMER)).alias("customer_margin"),
            null_to_zero(sum_held_margin(HOUSE)).alias("house_margin"),
        )
    )


def get_top_firms(accounts: DataFrame, n: int = NUM_TOP_FIRMS) -> DataFrame:
    """Return the top `n` firms by margin per weekday and segment, identified by `firmname`."""
    group_cols = ["business_date", "segment"]
    firm_margins = (
        _get_segment_rows(accounts)
        .filter(F.isnotnull("firmname"))
        .groupBy(*group_cols, "firmname")
        .agg(null_to_zero(money_sum("held")).alias("margin"))
    )
    ranked = top_n(
        firm_margins, group_cols, [F.desc("margin"), F.asc("firmname")], n, "firm_rank"
    )
    return ranked.select(*group_cols, "firm_rank", "firmname", "margin")


def get_top_accounts(accounts: DataFrame, n: int = NUM_TOP_FIRMS) -> DataFrame:
    """Return the top `n` reportable account rows by margin for each date and market."""
    group_cols = ["business_date", "market"]
    order_by = [
        F.desc("held"),
        F.asc("house"),
        F.asc_nulls_last("firm_id"),
        F.asc("origin"),
    ]
    ranked = top_n(
        get_reportable_rows(accounts), group_cols, order_by, n, "account_rank"
    )
    return ranked.select(
        *group_cols, "account_rank", "house", "firm_id", "origin", "held"
    )


def _get_segment_rows(accounts: DataFrame) -> DataFrame:
    return normalize_accounts(accounts).filter(
        F.col("house").isin(_FULLY_COVERED_HOUSES)
        & is_weekday("business_date")
        & F.isnotnull("segment")
    )
