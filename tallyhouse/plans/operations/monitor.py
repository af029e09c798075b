"""Daily load metrics for all file feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_daily_feed_totals(
    landing_files: DataFrame,
    filings: DataFrame,
    order_files: DataFrame,
    mapped_files: DataFrame,
) -> DataFrame:
    """Count files and bytes received, files rejected and lines loaded per arrival date and feed.

    Takes each load's file validation results; `mapped_files` must also include `data_lines`. A feed
    is named after its top-level folder, and `error_rate` is the fraction of data lines not loaded.
    """
    outcomes = (
        filings.selectExpr(
            "file_id", "fault IS NULL AS taken", "data_lines", "good_lines AS good"
        )
        .union(
            order_files.selectExpr(
                "file_id", "outcome = 'merged'", "data_lines", "data_lines - null_keys"
            )
        )
        .union(
            mapped_files.selectExpr(
                "file_id", "outcome = 'loaded'", "data_lines", "loaded_records"
            )
        )
    )
    return (
        landing_files.join(outcomes, "file_id")
        .groupBy(
            F.to_date("arrived_at").alias("arrival_date"),
            F.substring_index("object_key", "/", 1).alias("feed"),
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("size_bytes"),
            F.count_if(~F.col("taken")).alias("refused_files"),
            F.sum("data_lines").alias("data_lines"),
            F.expr("sum(if(taken, good, 0)) AS loaded_lines"),
        )
        .withColumn(
            "error_rate", F.expr("try_divide(data_lines - loaded_lines, data_lines)")
        )
    )


def with_data_line_count(mapped_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a `data_lines` count per file without reading line text. JSON has no header to skip."""
    line_counts = lines.groupBy("file_id").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("line_no") > 1).alias("after_header"),
    )
    data_lines = F.expr("coalesce(if(file_format = 'json', lines, after_header), 0)")
    joined = mapped_files.join(line_counts, "file_id", "left")
    return joined.select(*mapped_files.columns, data_lines.alias("data_lines"))
