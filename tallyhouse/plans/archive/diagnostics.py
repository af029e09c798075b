"""Profile duplicates in the archives and find those that exact deduplication would miss."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.text import matching_condition_names, normalize_identifier
from tallyhouse.operators.duplicates import (
    content_columns,
    content_hash,
    deduplicate_with_counts,
    deduplicate,
)
from tallyhouse.operators.joins import join_to_lookup
from tallyhouse.sources.scratch import materialize

# 2**16 HyperLogLog registers give a standard error of 0.4%.
_SKETCH_SIZE = 16

_POSITION_KEYS = [
    "reporting_firm_id",
    "account_code",
    "contract_market_code",
    "futures_expiration_date",
    "report_date",
]


def profile_duplicates(**archives: DataFrame) -> DataFrame:
    """Count total rows and redundant duplicates per archive, reporting firm and month."""

    def profile_archive(archive: DataFrame) -> DataFrame:
        copy_count = F.col("copies")
        return (
            deduplicate_with_counts(archive)
            .groupBy(
                F.col("reporting_firm_id").cast("string").alias("reporting_firm_id"),
                month_start("report_date").alias("month_start"),
            )
            .agg(
                F.sum(copy_count).alias("total_rows"),
                F.sum(copy_count - 1).alias("surplus_rows"),
                F.count_if(copy_count > 1).alias("duplicate_sets"),
                F.max(copy_count).alias("largest_set"),
            )
        )

    return _union_archive_reports(archives, profile_archive)


def estimate_duplicates(**archives: DataFrame) -> DataFrame:
    """Estimate the duplicate count per archive and month, shuffling only HyperLogLog sketches."""

    def estimate_counts(archive: DataFrame) -> DataFrame:
        approx_distinct = F.hll_sketch_estimate(
            F.hll_sketch_agg("content", _SKETCH_SIZE)
        )
        return (
            archive.select(
                month_start("report_date").alias("month_start"),
                content_hash(archive).alias("content"),
            )
            .groupBy("month_start")
            .agg(
                F.count("*").alias("total_rows"),
                F.least(approx_distinct, F.count("*")).alias("distinct_estimate"),
            )
            .withColumn(
                "surplus_estimate", F.col("total_rows") - F.col("distinct_estimate")
            )
        )

    return _union_archive_reports(archives, estimate_counts)


def find_near_duplicates(archive: DataFrame) -> DataFrame:
    """Find deduplicated rows that differ from a newer row only in case, padding or null vs. blank.

    Most rows are unique. A first pass filters those out by shuffling only hashes, and the
    remaining candidates are compared on their full values.
    """
    string_cols = sorted(name for name, dtype in archive.dtypes if dtype == "string")
    normalized_key = F.struct(
        *(
            (
                normalize_identifier(name).alias(name)
                if name in string_cols
                else F.col(name)
            )
            for name in content_columns(archive)
        )
    )
    hashed = archive.withColumn("hash", F.xxhash64(normalized_key))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    candidates = join_to_lookup(
        hashed, duplicate_hashes, "hash", prune_scan=False
    ).select(*archive.columns)
    variants = materialize(
        deduplicate(candidates).select(
            normalized_key.alias("likeness"), F.struct("id", *string_cols).alias("row")
        )
    )
    latest_variants = (
        variants.groupBy("likeness")
        .agg(F.max("row").alias("kept"), F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
    )
    row, latest_row = F.col("row"), F.col("kept")
    differing_cols = matching_condition_names(
        {name: ~row[name].eqNullSafe(latest_row[name]) for name in string_cols}
    )
    return (
        variants.join(materialize(latest_variants), "likeness")
        .filter(row["id"] != latest_row["id"])
        .select(
            row["id"].alias("id"),
            latest_row["id"].alias("kept_id"),
            "likeness.report_date",
            differing_cols.alias("differing_columns"),
        )
    )


def find_conflicting_reports(futures: DataFrame) -> DataFrame:
    """Return positions reported with conflicting long/short quantities, with the latest values."""
    return (
        futures.dropna(subset=_POSITION_KEYS)
        .groupBy(*_POSITION_KEYS, "long_qty", "short_qty")
        .agg(F.count("*").alias("rows"), F.max("id").alias("id"))
        .groupBy(*_POSITION_KEYS)
        .agg(
            F.count("*").alias("versions"),
            F.sum("rows").alias("report_rows"),
            F.max("id").alias("latest_id"),
            F.max_by("long_qty", "id").alias("long_qty"),
            F.max_by("short_qty", "id").alias("short_qty"),
        )
        .filter(F.col("versions") > 1)
    )


def _union_archive_reports(
    archives: dict[str, DataFrame], build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    reports = (
        build_report(archive).select(F.lit(name).alias("archive_name"), "*")
        for name, archive in archives.items()
    )
    return reduce(DataFrame.union, reports)
