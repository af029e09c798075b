"""Ranking operators that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.sql_text import identifier
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import materialize


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the `row_number` limit before the shuffle, so a group's task receives at
    most `n` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def concentration(
    df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    n: int,
    extra_sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each group's row count (`members`), `total` amount and sum of the `top` `n` amounts.

    Null amounts are ignored, and a sum with no values is null. The columns in `extra_sum_cols` are
    summed over the whole group and keep their names.
    """
    totals = df.groupBy(*group_cols).agg(
        F.count("*").alias("members"),
        F.sum(amount_col).alias("total"),
        *(F.sum(name).alias(name) for name in extra_sum_cols),
    )
    top_rows = top_n(df, group_cols, [F.desc(amount_col)], n)
    return join_null_safe(
        totals,
        top_rows.groupBy(*group_cols).agg(F.sum(amount_col).alias("top")),
        group_cols,
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by `order_by` (nulls sort lowest), plus any `extra_aggs`.

    Using an aggregate instead of a window allows partial aggregation before the shuffle and also
    works on streaming DataFrames.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    latest = F.expr(f"max(struct({', '.join(map(identifier, sort_cols))})) AS _latest")
    grouped = df.groupBy(*keys).agg(latest, *extra_aggs)
    select_exprs = (
        f"{'' if name in keys else '_latest.'}{identifier(name)}" for name in df.columns
    )
    return grouped.selectExpr(*select_exprs, *grouped.columns[len(keys) + 1 :])


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value` within each group as `output_col`.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned
    evenly regardless of group size and summed within each partition, then offset by the group's
    total from earlier partitions. Range boundaries are sampled, so the partitioned rows are
    materialized before being read twice.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_piece", F.spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_piece"]
    cumulative_total = F.sum("_total").over(
        Window.partitionBy(*group_cols).orderBy("_piece")
    )
    # Only a group that started in an earlier partition needs an offset: at most one per partition.
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(value).alias("_total"))
        .select(*partition_keys, (cumulative_total - F.col("_total")).alias("_carried"))
        .filter(F.col("_carried") != 0)
    )
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = partitioned.withColumn(output_col, F.sum(value).over(window))
    return (
        join_null_safe(partial_sums, offsets, partition_keys, "left")
        .withColumn(output_col, F.col(output_col) + F.coalesce("_carried", F.lit(0)))
        .drop("_piece", "_carried")
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Number the rows of each group from 1, like `row_number` but distributed across tasks."""
    return running_total(df, group_cols, order_by, F.lit(1), output_col)
