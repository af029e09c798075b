"""Deduplication of rows that match on every column but their unique id, using null-safe equality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import materialize


def content_columns(df: DataFrame, id_column: str = "id") -> list[str]:
    """Return the columns used to identify duplicates."""
    return [name for name in df.columns if name != id_column]


def deduplicate_with_counts(
    df: DataFrame, id_column: str = "id", *, counted: bool = False
) -> DataFrame:
    """Keep the row with the highest id in each duplicate group, with the group size in `copies`.

    If `counted` is true, the input's existing `copies` column is summed. Partial aggregation runs
    before the shuffle, so heavily duplicated rows do not cause skew.
    """
    data_df, count_expr = (
        (df.drop("copies"), F.sum("copies")) if counted else (df, F.count("*"))
    )
    group_columns = content_columns(data_df, id_column)
    # Grouping normalizes -0.0 to 0.0, so take floating-point values from the retained row.
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    float_aggs = (F.max_by(name, id_column).alias(name) for name in float_columns)
    return (
        df.groupBy(
            *(
                F.col(c).alias(f"_{c}") if c in float_columns else c
                for c in group_columns
            )
        )
        .agg(F.max(id_column).alias(id_column), count_expr.alias("copies"), *float_aggs)
        .select(*data_df.columns, "copies")
    )


def deduplicate(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Keep the row with the highest id in each duplicate group."""
    return deduplicate_with_counts(df, id_column).drop("copies")


def find_duplicate_rows(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Return the rows that have a duplicate with a higher id.

    Most rows are unique, so a first pass filters those out by shuffling only hashes. Only the
    remaining candidates are compared on their full values.
    """
    hashed = df.withColumn("_hash", content_hash(df, id_column))
    dup_hashes = materialize(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates = materialize(
        hashed.join(broadcast_if_small(dup_hashes), "_hash", "semi").drop("_hash")
    )
    # Ids are unique, so this join is not skewed no matter how many duplicates a row has.
    retained_ids = deduplicate(candidates, id_column).select(id_column)
    return candidates.join(retained_ids, id_column, "left_anti").select(*df.columns)


def content_hash(df: DataFrame, id_column: str = "id") -> Column:
    """Return a 64-bit hash of all columns except the id."""
    columns = content_columns(df, id_column)
    # xxhash64 skips nulls, so without the null flags ('a', null) and (null, 'a') would collide.
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))
