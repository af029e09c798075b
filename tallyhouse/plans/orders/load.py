"""Merging order files into the stored orders table.

Applying files one after another leaves each order as its last accepted file has it. So any number
of files are merged at once, by keeping the latest row per order. Stored rows remember their file
and its arrival, which keeps an older file that is read late from overwriting a newer one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import or_zero
from tallyhouse.operators.joins import join_to_lookup
from tallyhouse.operators.merge import KeyedTable, compare, new_files
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.plans.orders.staging import (
    MERGED,
    ORDER_FIELDS,
    ORDER_VALUES,
    judge_files,
    order_files,
    stage_orders,
)
from tallyhouse.sources.files import ARRIVAL_ORDER
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.store import Store

ORDERS = KeyedTable("orders", ["order_id"], ARRIVAL_ORDER)
STAGING = "orders_staging"
ORDER_FILES = "order_files"
MERGE_LOG = "merge_log"


@scratch_scope()
def load_orders(store: Store, landing_files: DataFrame, lines: DataFrame) -> None:
    """Merge the new order files in one commit.

    `order_files` reports each one's outcome, and `merge_log` what it inserted and updated.
    """
    with store.commit() as commit:
        files = new_files(store, ORDER_FILES, order_files(landing_files))
        if files is None:
            return
        staged = commit.replace(STAGING, stage_orders(files, lines))
        judged = commit.append(ORDER_FILES, judge_files(files, staged))
        accepted = _keyed_rows(staged, judged.filter(F.col("outcome") == MERGED)).drop(
            "line_no"
        )
        merged = ORDERS.merge(commit, accepted)
        commit.append(
            MERGE_LOG, _merge_log(judged, ORDERS.read_matching(store, merged), merged)
        )
        commit.clear(STAGING)
    store.free(STAGING)


def compare_with_sources(
    store: Store, landing_files: DataFrame, lines: DataFrame
) -> DataFrame:
    """The orders whose last well-formed line, in any file, is not what the stored table holds."""
    files = order_files(landing_files)
    sent = _keyed_rows(stage_orders(files, lines), files)
    latest = latest_per_key(sent, ["order_id"], [*ARRIVAL_ORDER, "line_no"])
    return compare(latest, ORDERS.read(store), ["order_id"], ORDER_VALUES).select(
        "order_id",
        "difference",
        F.array_join("differing_columns", ",").alias("differing_columns"),
        F.col("source.file_id").alias("source_file_id"),
        F.col("source.total_amount").alias("source_amount"),
        F.col("target.total_amount").alias("target_amount"),
    )


def _keyed_rows(staged: DataFrame, files: DataFrame) -> DataFrame:
    keyed = staged.filter(F.isnotnull("order_id"))
    rows = join_to_lookup(
        keyed, files.select(*ARRIVAL_ORDER), "file_id", prune_scan=False
    )
    return rows.select(*ORDER_FIELDS, *ARRIVAL_ORDER, "line_no")


def _merge_log(judged: DataFrame, stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Compare each line with its order's previous version; there is at most one per file."""
    versions = accepted.withColumn("is_new", F.lit(True)).unionByName(
        stored.withColumn("is_new", F.lit(False))
    )
    order = Window.partitionBy("order_id")
    arrival = F.struct(*ARRIVAL_ORDER)
    values = F.struct(*ORDER_VALUES)
    previous = F.lag(values).over(order.orderBy(*ARRIVAL_ORDER))
    is_outdated = arrival < F.max(F.when(~F.col("is_new"), arrival)).over(order)
    effect = (
        F.when(is_outdated | (previous == values), "unchanged")
        .when(previous.isNull(), "inserted")
        .otherwise("updated")
    )
    effects = ["inserted", "updated", "unchanged"]
    counts = (
        versions.withColumn("effect", effect)
        .filter("is_new")
        .groupBy("file_id")
        .agg(*(F.count_if(F.col("effect") == name).alias(name) for name in effects))
    )
    return judged.join(counts, "file_id", "left").select(
        "file_id",
        "outcome",
        "data_lines",
        "null_keys",
        *(
            F.when(F.col("outcome") == MERGED, or_zero(name)).alias(name)
            for name in effects
        ),
    )
