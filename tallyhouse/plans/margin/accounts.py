"""Normalized account rows and clearing member reference data for the margin reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import money_sum
from tallyhouse.functions.sql_text import to_sql_literals
from tallyhouse.functions.text import first_nonblank

FUTURES = "FuturesOptions"
RATE_SWAPS = "IRS"
CREDIT_SWAPS = "CDS"
CUSTOMER, HOUSE = "C", "H"

# The clearing houses whose margin is reported, by market.
HOUSES_BY_MARKET = {
    FUTURES: ("CME", "ICEU", "ICUS"),
    RATE_SWAPS: ("CME", "LCHLTD", "EUX"),
    CREDIT_SWAPS: ("CME", "ICC", "ICEU", "LCHSA"),
}
HOUSES = sorted({house for houses in HOUSES_BY_MARKET.values() for house in houses})

# Composite key: a firm ID is only unique within its clearing house.
MEMBER_KEY = ["house", "firm_id"]


def normalize_accounts(accounts: DataFrame) -> DataFrame:
    """Map `margin_accounts` to the reporting schema. `held` is positive when margin is held."""
    return accounts.selectExpr(
        "reportingdate AS business_date",
        "clearingorganizationid AS house",
        "clearingfirmid AS firm_id",
        "firmname",
        "marketsegment AS market",
        f"""CASE WHEN market = '{FUTURES}' THEN 'FO'
                 WHEN market IN ('{RATE_SWAPS}', '{CREDIT_SWAPS}') THEN 'Swaps' END AS segment""",
        f"if(startswith(clearingfundsegregationtype, 'C'), '{CUSTOMER}', '{HOUSE}') AS origin",
        "-totalmarginamount AS held",
    )


def get_reportable_rows(accounts: DataFrame) -> DataFrame:
    """Return normalized account rows that hold margin in a reported market and clearing house."""
    is_reported = " OR ".join(
        f"marketsegment = '{market}' AND clearingorganizationid IN ({to_sql_literals(houses)})"
        for market, houses in HOUSES_BY_MARKET.items()
    )
    return normalize_accounts(
        accounts.filter(is_reported).filter("totalmarginamount < 0")
    )


def sum_held_margin(origin: str, market: str | None = None) -> Column:
    """Sum held margin for an origin, optionally within one market; null if no rows match."""
    in_market = f"market = '{market}'" if market else "true"
    return money_sum(F.expr(f"if(origin = '{origin}' AND {in_market}, held, NULL)"))


def get_member_listings(firms: DataFrame) -> DataFrame:
    """Return the `firm_reference` rows with a non-null member key, each with its `group_name`.

    The group name is the parent's name, falling back to the member's own legal name.
    """
    return firms.select(
        "ref_date",
        F.col("clearingorganizationid").alias("house"),
        F.col("clearingfirmid").alias("firm_id"),
        first_nonblank("firmparentname", "firmleiname").alias("group_name"),
    ).filter(F.isnotnull("house") & F.isnotnull("firm_id"))
