"""Open swap metrics and daily turnover. Swaps are identified by record key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import null_to_zero, safe_divide
from tallyhouse.functions.text import normalize_identifier
from tallyhouse.operators.ranking import concentration, latest_per_key
from tallyhouse.plans.filings.names import SLICE_KEY
from tallyhouse.sources.files import ARRIVAL_ORDER
from tallyhouse.sources.scratch import materialize

NUM_TOP_PARTIES = 5
NOTIONAL_FIELDS = ("notlccyleg1", "notlamtleg1", "cld", "cp1")

_SERIES_KEY = ["asset_class", "filer"]
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_SIZE = 14


def compute_daily_turnover(mart: DataFrame, current_filings: DataFrame) -> DataFrame:
    """Count new, ended and continued swaps per slice, relative to the filer's previous filing."""
    # `dates` is deduplicated, so its size is bounded by one entry per calendar day.
    swap_counts = (
        mart.groupBy(*_SERIES_KEY, "record_key")
        .agg(F.sort_array(F.collect_set("file_date")).alias("dates"))
        .select(*_SERIES_KEY, "dates", F.posexplode("dates").alias("at", "file_date"))
        .groupBy(*SLICE_KEY, F.get("dates", F.col("at") - 1).alias("last_seen"))
        .agg(F.count("*").alias("swaps"))
    )
    date_window = Window.partitionBy(*_SERIES_KEY).orderBy("file_date")
    continued_count = F.when(
        F.col("last_seen") == F.col("previous_date"), F.col("swaps")
    )
    slice_counts = (
        current_filings.select(
            *SLICE_KEY, F.lag("file_date").over(date_window).alias("previous_date")
        )
        .join(swap_counts, SLICE_KEY, "left")
        .groupBy(*SLICE_KEY, "previous_date")
        .agg(
            null_to_zero(F.sum("swaps")).alias("open_swaps"),
            null_to_zero(F.sum(continued_count)).alias("continued_swaps"),
        )
    )
    previous_open_count = null_to_zero(F.lag("open_swaps").over(date_window))
    return slice_counts.select(
        *SLICE_KEY,
        "previous_date",
        "open_swaps",
        (F.col("open_swaps") - F.col("continued_swaps")).alias("new_swaps"),
        (previous_open_count - F.col("continued_swaps")).alias("ended_swaps"),
        "continued_swaps",
    )


def summarize_notional(mart: DataFrame) -> DataFrame:
    """Compute open and cleared notional and top-five party share by day, asset class and currency.

    Swaps are deduplicated within each day and asset class, keeping the latest record.
    """
    dedup_keys = ["file_date", "asset_class", "record_key"]
    order_columns = [*ARRIVAL_ORDER, "line_no"]
    group_keys = ["file_date", "asset_class", "currency"]
    party_totals = materialize(
        latest_per_key(
            mart.select(*dedup_keys, *order_columns, *NOTIONAL_FIELDS),
            dedup_keys,
            order_columns,
        )
        .withColumnRenamed("notlccyleg1", "currency")
        .groupBy(*group_keys, normalize_identifier("cp1").alias("party"))
        .agg(
            F.count("*").alias("swaps"),
            null_to_zero(F.sum("notlamtleg1")).alias("notional"),
            null_to_zero(
                F.sum(F.when(F.col("cld") == "Y", F.col("notlamtleg1")))
            ).alias("cleared"),
        )
    )
    return concentration(
        party_totals, group_keys, "notional", NUM_TOP_PARTIES, ["swaps", "cleared"]
    ).select(
        *group_keys,
        "swaps",
        F.col("total").alias("notional"),
        F.col("cleared").alias("cleared_notional"),
        safe_divide(F.col("top"), F.col("total")).alias("share_top5"),
    )


def estimate_distinct_swaps(mart: DataFrame) -> DataFrame:
    """Estimate the distinct swap count per asset class and overall (`ALL`).

    Only HyperLogLog sketches are shuffled. The overall estimate merges the per-class sketches.
    """
    class_sketches = mart.groupBy("asset_class").agg(
        F.count("*").alias("mart_rows"),
        F.hll_sketch_agg("record_key", _SKETCH_SIZE).alias("keys"),
    )
    overall_sketch = class_sketches.agg(
        F.lit("ALL"), null_to_zero(F.sum("mart_rows")), F.hll_union_agg("keys")
    )
    return class_sketches.union(overall_sketch).select(
        "asset_class",
        "mart_rows",
        F.hll_sketch_estimate("keys").alias("swaps_estimate"),
    )
