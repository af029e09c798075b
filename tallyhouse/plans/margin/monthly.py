"""The month-end cleared margin report and its underlying firm group rankings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import add_ignoring_nulls, money_sum, safe_divide
from tallyhouse.functions.dates import is_month_end
from tallyhouse.operators.ranking import number_rows, top_n
from tallyhouse.operators.reshape import to_long
from tallyhouse.plans.margin.accounts import (
    CREDIT_SWAPS,
    CUSTOMER,
    FUTURES,
    HOUSE,
    MEMBER_KEY,
    RATE_SWAPS,
    sum_held_margin,
    get_member_listings,
    get_reportable_rows,
)
from tallyhouse.sources.scratch import materialize

NUM_TOP_FIRMS = 5

# Report column -> (origin, market).
REPORT_CELLS = {
    "fo_c": (CUSTOMER, FUTURES),
    "fo_h": (HOUSE, FUTURES),
    "cds_c": (CUSTOMER, CREDIT_SWAPS),
    "cds_h": (HOUSE, CREDIT_SWAPS),
    "irs_c": (CUSTOMER, RATE_SWAPS),
    "irs_h": (HOUSE, RATE_SWAPS),
}


def build_monthly_report(
    accounts: DataFrame,
    firms: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute totals and the top five groups' shares for each month-end that has customer margin.

    To match the published series, `total` includes rate swaps and futures only when both are
    present. If either is missing on a date, `total` equals `cds`.
    """
    group_margins = materialize(
        _aggregate_group_margins(get_reportable_rows(accounts), firms, start, end)
    )
    measures = _customer_measures()
    amounts = to_long(
        group_margins, ["business_date"], measures, "measure", "amount"
    ).dropna()
    top_totals = (
        top_n(amounts, ["business_date", "measure"], [F.desc("amount")], NUM_TOP_FIRMS)
        .groupBy("business_date")
        .agg(
            *(
                F.sum(_value_for_measure(name, "amount")).alias(f"top_{name}")
                for name in measures
            )
        )
    )
    totals = group_margins.groupBy("business_date").agg(
        *(money_sum(name).alias(name) for name in REPORT_CELLS)
    )
    futures, cds, irs = (
        add_ignoring_nulls(F.col(f"{market}_c"), F.col(f"{market}_h"))
        for market in ("fo", "cds", "irs")
    )
    return totals.join(top_totals, "business_date").select(
        "business_date",
        add_ignoring_nulls(cds, irs + futures).alias("total"),
        futures.alias("futures"),
        cds.alias("cds"),
        irs.alias("irs"),
        *REPORT_CELLS,
        *(
            safe_divide(F.col(f"top_{name}"), measures[name]).alias(f"{name}_top5")
            for name in measures
        ),
    )


def rank_firm_groups(accounts: DataFrame, firms: DataFrame) -> DataFrame:
    """Rank all firm groups by customer futures, swaps and total margin at each month-end."""
    customer_rows = get_reportable_rows(accounts).filter(F.col("origin") == CUSTOMER)
    group_cols = ["business_date", "group_name"]
    measures = _customer_measures()
    ranked = number_rows(
        to_long(
            _aggregate_group_margins(customer_rows, firms),
            group_cols,
            measures,
            "measure",
            "amount",
        ),
        ["business_date", "measure"],
        [F.desc_nulls_last("amount"), F.asc_nulls_first("group_name")],
        "rank",
    )
    return ranked.groupBy(*group_cols).agg(
        *(
            F.max(_value_for_measure(name, "amount")).alias(f"customer_{name}")
            for name in measures
        ),
        *(
            F.max(_value_for_measure(name, "rank")).cast("int").alias(f"{name}_rank")
            for name in measures
        ),
    )


def _value_for_measure(measure: str, column: str) -> Column:
    return F.when(F.col("measure") == measure, F.col(column))


def _customer_measures() -> dict[str, Column]:
    swaps = add_ignoring_nulls(F.col("irs_c"), F.col("cds_c"))
    return {
        "fo": F.col("fo_c"),
        "swaps": swaps,
        "total": add_ignoring_nulls(F.col("fo_c"), swaps),
    }


def _aggregate_group_margins(
    reportable_rows: DataFrame,
    firms: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Aggregate `REPORT_CELLS` per month-end and group name, using that date's firm snapshot.

    Unmatched members get a null group name, and a member with two names is counted under both.
    Accounts are pre-aggregated per member so that large firms do not skew the join.
    """
    is_report_date = is_month_end("business_date", start, end)
    join_keys = ["business_date", *MEMBER_KEY]
    member_margins = (
        reportable_rows.filter(is_report_date)
        .groupBy(*join_keys)
        .agg(
            *(
                sum_held_margin(*origin_market).alias(name)
                for name, origin_market in REPORT_CELLS.items()
            )
        )
    )
    group_names = (
        get_member_listings(firms)
        .withColumnRenamed("ref_date", "business_date")
        .filter(is_report_date)
    )
    return (
        member_margins.join(group_names.distinct(), join_keys, "left")
        .groupBy("business_date", "group_name")
        .agg(*(money_sum(name).alias(name) for name in REPORT_CELLS))
    )
