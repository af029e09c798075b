"""Join helpers.

Adaptive query execution only splits a skewed join if both sides are shuffled just for that join, so
inputs that come directly from an aggregation or another join on the same key are materialized first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql_text import identifier, to_sql_literals
from tallyhouse.sources.scratch import materialize

# Spark's default threshold is too low to broadcast a file list and avoid shuffling the files' lines.
BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024
# Estimated ratio of a table's in-memory size to its compressed size on disk.
_SIZE_EXPANSION_FACTOR = 8
# A key with more than 1 / SALT_BUCKETS of all rows is hot, and is salted into this many buckets.
SALT_BUCKETS = 1000
# Above this many keys, planning the IN filter costs more than predicate pushdown saves.
_MAX_PUSHED_KEYS = 10_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is within the limit."""
    return F.broadcast(rows) if _is_broadcastable(rows) else rows


def join_to_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, *, prune_scan: bool = True
) -> DataFrame:
    """Inner join `rows` to a much smaller, materialized `lookup` table on `key`.

    The lookup is broadcast if its estimated size is within the limit; otherwise, hot keys are
    salted. With `prune_scan`, the lookup keys are pushed down to the scan of `rows`, so processing
    a few new files does not require a full scan of every file's lines.
    """
    if prune_scan:
        keys = [
            value for (value,) in lookup.select(key).dropna().take(_MAX_PUSHED_KEYS + 1)
        ]
        if len(keys) <= _MAX_PUSHED_KEYS:
            rows = rows.filter(
                f"{identifier(key)} IN ({to_sql_literals(keys)})" if keys else "false"
            )
    if _is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), key)
    return salted_join(rows, lookup, key)


def salted_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join on `key`, salting hot keys by input partition to spread them across tasks.

    Hot keys are detected with a fixed-size sketch, and only their lookup rows are replicated.
    """
    (hot_keys,) = rows.freqItems([key], support=1 / SALT_BUCKETS).first()
    num_buckets = F.when(F.col(key).isin(hot_keys), SALT_BUCKETS).otherwise(1)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        rows.withColumn("_salt", F.spark_partition_id() % num_buckets)
        .join(salted_lookup.hint("merge"), [key, "_salt"])
        .drop("_salt")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left or anti join, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{identifier(key)} <=> {identifier(aliases[key])}" for key in keys
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def lookup_with_fallback(
    terms: DataFrame, term_col: str, items: DataFrame, keys: dict[str, str]
) -> DataFrame:
    """Join each term to `items` on the first join key that produces a match.

    `keys` maps labels to item columns in priority order, and `matched_by` holds the matching label.
    Unmatched terms are kept, with nulls in `matched_by` and the item columns.
    """
    labeled = terms.withColumn("matched_by", F.lit(None))
    for label, key in keys.items():
        item_keys = (
            items.select(F.col(key).alias(term_col))
            .distinct()
            .withColumn("_hit", F.lit(label))
        )
        labeled = labeled.join(item_keys, term_col, "left")
        labeled = labeled.withColumn(
            "matched_by", F.coalesce("matched_by", "_hit")
        ).drop("_hit")
    labeled = materialize(labeled)
    result = labeled.filter(F.isnull("matched_by"))
    for label, key in keys.items():
        matches = labeled.filter(F.col("matched_by") == label).join(
            items, F.col(term_col) == F.col(key)
        )
        result = matches.unionByName(result, allowMissingColumns=True)
    return result


def _is_broadcastable(rows: DataFrame) -> bool:
    """Check the broadcast limit using Spark's file listing statistics, without triggering a job."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes * _SIZE_EXPANSION_FACTOR <= BROADCAST_LIMIT_BYTES
