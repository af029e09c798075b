"""Operators for reshaping DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters and projections.

    With `withColumn`, the optimizer inlines the expression into every filter that references it.
    It does not inline through a generator, so using one evaluates the expression once per row.
    """
    return df.select("*", F.explode(F.array(expr)).alias(output_col))


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column],
    variable_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per input row and entry of `values`, with the entry's name and value."""
    entries = (
        F.struct(F.lit(name).alias(variable_col), column.alias(value_col))
        for name, column in values.items()
    )
    return df.select(*id_cols, F.inline(F.array(*entries)))


def build_frequency_table(
    df: DataFrame, group_cols: Sequence[str], category_cols: Sequence[str]
) -> DataFrame:
    """Count each combination of `category_cols` per group, with percentages and running totals.

    Rows with a null in `category_cols` are excluded. These columns should be low-cardinality codes.
    """
    counts = (
        df.dropna(subset=list(category_cols))
        .groupBy(*group_cols, *category_cols)
        .agg(F.count("*").alias("frequency"))
    )
    group_window = Window.partitionBy(*group_cols)
    total = F.sum("frequency").over(group_window)
    cumulative_count = F.sum("frequency").over(group_window.orderBy(*category_cols))
    return counts.select(
        "*",
        (F.col("frequency") * 100.0 / total).alias("pct"),
        cumulative_count.alias("cumulative_frequency"),
        (cumulative_count * 100.0 / total).alias("cumulative_pct"),
    )
