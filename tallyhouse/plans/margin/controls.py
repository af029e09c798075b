"""Data quality checks to review before relying on the margin report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_end, month_start, weekdays_between
from tallyhouse.operators.reshape import build_frequency_table
from tallyhouse.plans.margin.accounts import HOUSES, get_reportable_rows

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# At or above this limit, an amount with cents can lose precision as a double.
_DOUBLE_PRECISION_LIMIT = 10**13


def compute_market_frequency(accounts: DataFrame) -> DataFrame:
    """Count reportable rows per date, market and clearing house, with running totals."""
    return build_frequency_table(
        get_reportable_rows(accounts), ["business_date"], ["market", "house"]
    )


def compute_calendar_coverage(accounts: DataFrame) -> DataFrame:
    """Compute weekday coverage per month and house, including houses with no reportable rows."""
    months = F.sequence(
        month_start(F.min("reportingdate")),
        month_start(F.max("reportingdate")),
        F.expr("INTERVAL 1 MONTH"),
    )
    weekdays = weekdays_between("month_start", F.last_day("month_start"))
    expected_days = (
        accounts.agg(months.alias("months"))
        .select(F.explode("months").alias("month_start"))
        .withColumn("business_date", F.explode(weekdays))
        .withColumn("house", F.explode(F.lit(HOUSES)))
    )
    daily_counts = (
        get_reportable_rows(accounts)
        .groupBy("business_date", "house")
        .agg(F.count("*").alias("rows"))
    )
    day = F.col("business_date")
    is_reported = F.isnotnull("rows")
    return (
        expected_days.join(daily_counts, ["business_date", "house"], "left")
        .withColumn("month_end", month_end("month_start"))
        .groupBy("month_start", "house", "month_end")
        .agg(
            F.count("*").cast("int").alias("weekdays"),
            F.count("rows").cast("int").alias("reported_days"),
            F.min(F.when(~is_reported, day)).alias("first_missing_day"),
            F.bool_or(is_reported & (day == F.col("month_end"))).alias(
                "month_end_reported"
            ),
        )
    )


def estimate_margin_quantiles(accounts: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the margin held per account, by month and market.

    Each estimate is an actual input value. The sketch uses doubles, so estimates beyond double
    precision are looked up in a second scan, which uses file statistics to skip smaller amounts.
    """
    group_cols = ["month_start", "market"]

    def get_reportable_with_month(df: DataFrame) -> DataFrame:
        return get_reportable_rows(df).withColumn(
            "month_start", month_start("business_date")
        )

    held_as_double = F.col("held").cast("double")
    estimates = F.percentile_approx(
        held_as_double, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    approx_quantiles = (
        get_reportable_with_month(accounts)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("account_rows"), estimates.alias("estimates"))
        .select(
            "*",
            *(F.col("estimates")[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
    large_amounts = get_reportable_with_month(
        accounts.filter(F.col("totalmarginamount") <= -_DOUBLE_PRECISION_LIMIT)
    )
    return (
        approx_quantiles.join(
            large_amounts.select(*group_cols, "held"), group_cols, "left"
        )
        .groupBy(*group_cols, "account_rows", *_QUANTILES)
        .agg(
            *(
                F.max(F.when(held_as_double == F.col(name), F.col("held"))).alias(
                    f"exact_{name}"
                )
                for name in _QUANTILES
            )
        )
        .select(
            *group_cols,
            "account_rows",
            *(
                F.coalesce(
                    f"exact_{name}", F.col(name).try_cast("decimal(18,2)")
                ).alias(name)
                for name in _QUANTILES
            ),
        )
    )
