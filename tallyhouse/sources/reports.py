"""Read and write human-readable CSV reports."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import utc_now
from tallyhouse.functions.delimited import to_csv_line
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.scratch import create_scratch_folder

# Standard CSV: quotes are doubled, not escaped by a backslash, and values are not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def resolve_report_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch folder."""
    return (output_dir or create_scratch_folder(spark, "report")).rstrip("/")


@contextmanager
def drafting(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path for a report, which replaces `folder` if the block succeeds.

    Any existing report is archived in the sibling `_earlier` folder. If nothing is written to the
    staging path, `folder` does not exist afterwards.
    """
    parent, _, name = folder.rpartition("/")
    fs = FileSystem(spark, folder)
    with fs.temporary_folder(parent, "_draft") as staging_dir:
        yield f"{staging_dir}/{name}"
        if fs.exists(folder):
            fs.rename(folder, f"{parent}/_earlier/{name}-{utc_now():%Y%m%dT%H%M%S.%f}")
        if fs.exists(f"{staging_dir}/{name}"):
            fs.rename(f"{staging_dir}/{name}", folder)


def write_csv(df: DataFrame, folder: str, *, even_if_empty: bool = True) -> None:
    """Write a report of any size as a folder of CSV part files, each with a header."""
    with drafting(df.sparkSession, folder) as staging_path:
        if even_if_empty or not df.isEmpty():
            df.write.options(**_CSV_OPTIONS).csv(staging_path)


def publish_csv(report_df: DataFrame, folder: str, file_names: Sequence[str]) -> None:
    """Write a small, sorted report as a single CSV file under each of `file_names`.

    Intended for reports whose row count is bounded by the number of calendar dates. Existing files
    are replaced atomically, so readers never see a partial report.
    """
    fs = FileSystem(report_df.sparkSession, folder)
    with fs.temporary_folder(folder, "_draft") as staging_dir:
        write_csv(report_df.coalesce(1), f"{staging_dir}/written")
        (part_file,) = fs.names(f"{staging_dir}/written")
        for file_name in file_names:
            fs.copy(f"{staging_dir}/written/{part_file}", f"{staging_dir}/{file_name}")
            fs.rename(
                f"{staging_dir}/{file_name}", f"{folder}/{file_name}", replace=True
            )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV report with the given schema."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).schema(schema).csv(path)


def write_csv_per_group(df: DataFrame, folder: str) -> None:
    """Write a folder of CSV part files per group, each with its own columns, in a single pass.

    Each row holds a `group` name, a `part` number and two string arrays: the group's `header` and
    the row's `cells`. Each part file is written by one task and starts with the header.
    Unlike DataFrame column names, header names can be identical except for case.
    """
    row_number = F.row_number().over(
        Window.partitionBy("group", "part").orderBy("line")
    )
    header = F.when(F.col("position") == 1, to_csv_line(F.col("header")))
    lines_df = (
        df.select("group", "part", "header", to_csv_line(F.col("cells")).alias("line"))
        .withColumn("position", row_number)
        .sortWithinPartitions("group", "part", "position")
        .select("group", "part", F.concat_ws("\n", header, "line"))
    )
    fs = FileSystem(df.sparkSession, folder)
    with drafting(df.sparkSession, folder) as staging_path:
        partitioned_dir = f"{staging_path}-written"
        lines_df.write.partitionBy("group", "part").text(partitioned_dir)
        for path in fs.folders_at(partitioned_dir, 2):
            group, part = (segment.partition("=")[2] for segment in path.split("/"))
            (name,) = fs.names(f"{partitioned_dir}/{path}")
            fs.rename(
                f"{partitioned_dir}/{path}/{name}",
                f"{staging_path}/{group}/part-{part:0>5}.csv",
            )
