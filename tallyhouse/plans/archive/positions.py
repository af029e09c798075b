"""Trader position analytics computed on deduplicated archive rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import money_sum, null_to_zero, safe_divide
from tallyhouse.operators.duplicates import deduplicate
from tallyhouse.operators.graph import connected_groups
from tallyhouse.operators.ranking import concentration
from tallyhouse.operators.reshape import to_long
from tallyhouse.sources.scratch import materialize

TOP_TRADERS = 5

_MARKET_DAY_KEYS = ["report_date", "contract_market_code"]
_TRADER_DAY_KEYS = [*_MARKET_DAY_KEYS, "owner_id"]
_ACCOUNT_KEYS = ["reporting_firm_id", "account_code"]


def compute_net_positions(options: DataFrame, futures: DataFrame) -> DataFrame:
    """Compute each trader's net position per day and market, weighting options by delta."""
    future_nets = deduplicate(futures.dropna(subset=_TRADER_DAY_KEYS)).select(
        *_TRADER_DAY_KEYS,
        (null_to_zero("long_qty") - null_to_zero("short_qty")).alias("future_net"),
    )
    net_contracts = null_to_zero("long_qty").cast("decimal(10,0)") - null_to_zero(
        "short_qty"
    )
    option_nets = deduplicate(options.dropna(subset=_TRADER_DAY_KEYS)).select(
        *_TRADER_DAY_KEYS,
        (net_contracts * null_to_zero("delta_factor")).alias("option_net"),
    )
    return (
        future_nets.unionByName(option_nets, allowMissingColumns=True)
        .groupBy(*_TRADER_DAY_KEYS)
        .agg(
            null_to_zero(F.sum("future_net")).alias("futures_net"),
            null_to_zero(money_sum("option_net")).alias("options_net"),
            F.count("future_net").alias("future_rows"),
            F.count("option_net").alias("option_rows"),
        )
    )


def compute_market_concentration(futures: DataFrame) -> DataFrame:
    """Compute the top five traders' share of the long and short sides per day and market."""
    trader_totals = (
        deduplicate(futures.dropna(subset=_MARKET_DAY_KEYS))
        .groupBy(*_TRADER_DAY_KEYS)
        .agg(F.sum("long_qty").alias("long"), F.sum("short_qty").alias("short"))
    )
    sides = {side: null_to_zero(side) for side in ("long", "short")}
    holdings = to_long(trader_totals, _MARKET_DAY_KEYS, sides, "side", "contracts")

    def pivot_side(side: str, value: Column) -> Column:
        return F.max(F.when(F.col("side") == side, value))

    top_share = safe_divide(F.col("top"), F.col("total"))
    return (
        concentration(holdings, [*_MARKET_DAY_KEYS, "side"], "contracts", TOP_TRADERS)
        .groupBy(*_MARKET_DAY_KEYS)
        .agg(
            F.max("members").alias("traders"),
            *(
                pivot_side(side, F.col("total")).alias(f"total_{side}")
                for side in sides
            ),
            *(pivot_side(side, top_share).alias(f"{side}_top5") for side in sides),
        )
    )


def find_ownership_groups(options: DataFrame, futures: DataFrame) -> DataFrame:
    """Group owners into connected components based on shared accounts.

    An account's owners are linked to its minimum owner id rather than pairwise, so an account
    with n owners produces n edges instead of n squared.
    """
    columns = [F.col("reporting_firm_id").cast("string"), "account_code", "owner_id"]
    account_owners = materialize(
        options.select(*columns).union(futures.select(*columns)).dropna().distinct()
    )
    accounts = materialize(
        account_owners.groupBy(*_ACCOUNT_KEYS).agg(
            F.min("owner_id").alias("least_owner"), F.count("*").alias("owners")
        )
    )
    edges = account_owners.join(
        accounts.filter(F.col("owners") > 1), _ACCOUNT_KEYS
    ).select(F.col("owner_id").alias("a"), F.col("least_owner").alias("b"))
    # Attribute each account only to its minimum owner id so that it is counted once per group.
    nodes = (
        account_owners.select(
            F.col("owner_id").alias("node"), F.lit(0).alias("accounts")
        )
        .union(accounts.select("least_owner", F.lit(1)))
        .groupBy("node")
        .agg(F.sum("accounts").alias("accounts"))
    )
    return connected_groups(
        nodes, edges, F.sum("accounts").alias("group_accounts")
    ).select(
        F.col("node").alias("owner_id"),
        "group_id",
        F.col("group_size").alias("group_owners"),
        "group_accounts",
    )
