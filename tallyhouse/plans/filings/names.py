"""Parse filing file names and derive their load destinations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.field_types import DATE
from tallyhouse.functions.paths import base_name
from tallyhouse.plans.filings.settings import DEFAULTS, FilingSettings
from tallyhouse.sources.files import filter_files_by_prefix
from tallyhouse.sources.reports import drafting

SLICE_KEY = ["asset_class", "filer", "file_date"]


def parse_filing_names(
    landing_files: DataFrame, settings: FilingSettings = DEFAULTS
) -> DataFrame:
    """Filter landing files to filings and parse the slice key from each file name.

    The parsed columns are null if the name does not match the pattern. `file_dt` is the raw date
    string; `file_date` is also null if that string is not a valid date.
    """
    file_name = base_name("object_key")
    name_ok = file_name.rlike(settings.name_pattern)
    asset_class, filer, file_dt = (
        F.when(
            name_ok, F.upper(F.regexp_extract(file_name, settings.name_pattern, group))
        )
        for group in (1, 2, 3)
    )
    iso_date_sql = (
        "concat(left(file_dt, 4), '-', substr(file_dt, 5, 2), '-', right(file_dt, 2))"
    )
    return (
        filter_files_by_prefix(landing_files, settings.landing_prefix)
        .select(
            "file_id",
            "bucket_name",
            "object_key",
            "arrived_at",
            file_name.alias("file_name"),
            name_ok.alias("name_ok"),
            asset_class.alias("asset_class"),
            filer.alias("filer"),
            file_dt.alias("file_dt"),
        )
        .withColumn("file_date", F.expr(DATE.parse_sql(iso_date_sql)))
    )


def target_table(settings: FilingSettings) -> Column:
    """Return the mart table name for the row's asset class, or null for an unknown class."""
    is_known_class = F.col("asset_class").isin(*settings.asset_classes)
    return F.when(
        is_known_class, F.concat(F.lit(settings.table_prefix), F.lower("asset_class"))
    )


def staging_file_name() -> Column:
    """Return the filing's file name after it is recompressed as gzip."""
    return F.replace(F.upper("file_name"), F.lit(".ZIP"), F.lit(".GZ"))


def build_load_instructions(
    landing_files: DataFrame, settings: FilingSettings = DEFAULTS
) -> DataFrame:
    """Return each filing's source, slice, target table, staging path and archive key."""
    staging_path = F.concat(F.lit(f"{settings.staging_folder}/"), staging_file_name())
    archive_key = F.concat(
        F.lit(f"{settings.archive_folder}/"), "filer", F.lit("/"), "file_name"
    )
    return parse_filing_names(landing_files, settings).select(
        "file_id",
        F.struct("bucket_name", "object_key", "arrived_at").alias("source"),
        "file_name",
        "name_ok",
        "asset_class",
        "filer",
        "file_dt",
        F.concat(F.lit(settings.file_group_prefix), "asset_class").alias("file_group"),
        target_table(settings).alias("target_table"),
        F.when(F.col("name_ok"), staging_path).alias("processing_file"),
        archive_key.alias("archive_key"),
    )


def write_manifests(instructions: DataFrame, output_dir: str) -> None:
    """Write one JSON document per filing: to `manifests` if its name matched, else to `errors`."""
    error = F.lit(
        "The name does not give an asset class, a filer and a file date."
    ).alias("error")
    unmatched = instructions.filter("NOT name_ok").select(
        "file_id", "source", "file_name", error
    )
    for subdir, documents in (
        ("manifests", instructions.filter("name_ok")),
        ("errors", unmatched),
    ):
        with drafting(instructions.sparkSession, f"{output_dir}/{subdir}") as temp_path:
            documents.write.json(temp_path, ignoreNullFields=False)
