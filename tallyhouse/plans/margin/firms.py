"""Checks for missing and conflicting firm snapshot entries, which distort the margin report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import MONEY_TYPE, money_sum, null_to_zero
from tallyhouse.functions.dates import is_month_end
from tallyhouse.functions.text import normalize_identifier
from tallyhouse.operators.fuzzy import closest_names
from tallyhouse.plans.margin.accounts import (
    MEMBER_KEY,
    normalize_accounts,
    get_member_listings,
    get_reportable_rows,
)
from tallyhouse.sources.scratch import materialize


def find_name_conflicts(accounts: DataFrame, firms: DataFrame) -> DataFrame:
    """Find members with multiple group names in one snapshot, and the resulting margin overcount."""
    listing_key = ["ref_date", *MEMBER_KEY]
    conflicts = (
        get_member_listings(firms)
        .distinct()
        .groupBy(*listing_key)
        .agg(
            F.count("*").cast("int").alias("name_count"),
            F.sort_array(F.collect_list("group_name")).alias("group_names"),
        )
        .filter(F.col("name_count") > 1)
    )
    member_margins = (
        get_reportable_rows(accounts)
        .groupBy(F.col("business_date").alias("ref_date"), *MEMBER_KEY)
        .agg(F.sum("held").alias("held"))
    )
    overcounted = (F.col("name_count") - 1) * null_to_zero("held")
    return conflicts.join(member_margins, listing_key, "left").select(
        *conflicts.columns, overcounted.cast(MONEY_TYPE).alias("overcounted_margin")
    )


def find_unmatched_firms(accounts: DataFrame, firms: DataFrame) -> DataFrame:
    """Return month-end margin and last listed date for members missing from that date's snapshot."""
    member_margins = (
        get_reportable_rows(accounts)
        .filter(is_month_end("business_date"))
        .groupBy("business_date", *MEMBER_KEY)
        .agg(F.count("*").alias("account_rows"), money_sum("held").alias("held"))
    )
    # The collected sets stay small because a member has at most one date per snapshot.
    listing_dates = (
        get_member_listings(firms)
        .groupBy(*MEMBER_KEY)
        .agg(F.collect_set("ref_date").alias("dates"))
    )
    day = F.col("business_date")
    last_listed = F.array_max(F.filter("dates", lambda ref_date: ref_date <= day))
    return (
        member_margins.join(listing_dates, MEMBER_KEY, "left")
        .select(*member_margins.columns, last_listed.alias("last_listed"))
        .filter(~F.col("last_listed").eqNullSafe(day))
    )


def suggest_legal_names(accounts: DataFrame, firms: DataFrame) -> DataFrame:
    """Fuzzy match members missing from all snapshots to legal names within edit distance 2."""
    unmatched_names = materialize(
        normalize_accounts(accounts)
        .groupBy(*MEMBER_KEY, "firmname")
        .agg(F.count("*").alias("account_rows"))
        .join(
            get_member_listings(firms).select(*MEMBER_KEY).distinct(),
            MEMBER_KEY,
            "left_anti",
        )
        .groupBy(normalize_identifier("firmname").alias("name"))
        .agg(F.sum("account_rows").alias("account_rows"))
        .filter(F.isnotnull("name"))
    )
    legal_names = (
        firms.select(normalize_identifier("firmleiname").alias("candidate"))
        .dropna()
        .distinct()
    )
    best_matches = closest_names(
        unmatched_names.select("name"), materialize(legal_names)
    )
    return unmatched_names.join(best_matches, "name", "left").toDF(
        "firm_name", "account_rows", "legal_name", "edit_distance"
    )


def build_parent_history(firms: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each member's group name.

    A member's absence from a snapshot neither ends nor starts a period. Rows are deduplicated to
    one per member and snapshot before the window functions are applied.
    """
    snapshots = (
        get_member_listings(firms)
        .groupBy(*MEMBER_KEY, "ref_date")
        .agg(F.min("group_name").alias("group_name"))
    )
    member_window = Window.partitionBy(*MEMBER_KEY).orderBy("ref_date")
    position = F.row_number().over(member_window)
    is_renamed = ~F.col("group_name").eqNullSafe(
        F.lag("group_name").over(member_window)
    )
    period_starts = snapshots.select(
        "*",
        position.alias("position"),
        (F.count("*").over(Window.partitionBy(*MEMBER_KEY)) + 1).alias("past_last"),
        ((position == 1) | is_renamed).alias("starts_period"),
    ).filter("starts_period")
    next_position = F.coalesce(F.lead("position").over(member_window), "past_last")
    return period_starts.select(
        *MEMBER_KEY,
        F.col("ref_date").alias("valid_from"),
        F.lead("ref_date").over(member_window).alias("valid_to"),
        "group_name",
        (next_position - F.col("position")).cast("int").alias("snapshots"),
    )
