"""List landing files and read their lines with line numbers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.paths import base_name
from tallyhouse.functions.sql_text import literal
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table

ARRIVAL_ORDER = ("arrived_at", "file_id")

# Unpacked file names contain the file ID and, for part files, the starting line number.
_UNPACKED_NAME_PATTERN = r"\A(-?[0-9]+)(?:_([0-9]+))?(?:[.]|\z)"


def filter_files_by_prefix(landing_files: DataFrame, prefix: str) -> DataFrame:
    """Return landing files whose object key starts with `prefix`, excluding directory markers."""
    prefix_condition = f"startswith(object_key, {literal(prefix)})"
    return landing_files.filter(f"{prefix_condition} AND NOT endswith(object_key, '/')")


def read_deliveries(
    spark: SparkSession,
    data_dir: str,
    lines_table: str,
    unpacked_dir: str | None = None,
    line_sep: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read `landing_files` and their lines, from `unpacked_dir` if set or else `lines_table`."""
    landing_files = read_table(spark, data_dir, "landing_files")
    if unpacked_dir:
        return landing_files, read_unpacked_lines(spark, unpacked_dir, line_sep)
    return landing_files, read_table(spark, data_dir, lines_table)


def read_unpacked_lines(
    spark: SparkSession, directory: str, line_sep: str | None = None
) -> DataFrame:
    """Read lines from plain or gzip files named by file ID, such as `17.gz`.

    A gzip file is read by a single task, so large files should be split into parts whose names
    include the starting line number, such as `17_50001.gz`. The default line separators are `\\n`,
    `\\r\\n` and `\\r`.
    """
    file_id, first_line = (
        F.regexp_extract(
            base_name("_metadata.file_path"), _UNPACKED_NAME_PATTERN, group
        ).try_cast("bigint")
        for group in (1, 2)
    )
    text_df = spark.read.text(directory, recursiveFileLookup=True, lineSep=line_sep)
    _, lines = _number_lines(spark, text_df, file_id, F.coalesce(first_line, F.lit(1)))
    return lines


def list_files(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """Recursively list the non-empty files in a directory as `landing_files` rows.

    Object keys are relative to the directory. A rewritten file gets a new ID. No content is read.
    """
    files = spark.read.load(
        directory, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return _to_landing_files(files, directory)


def read_lines(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """Read lines from plain or compressed files under a directory, with `list_files` file IDs."""
    text_df = spark.read.text(
        directory, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    _, lines = _number_lines(spark, text_df, source_file_id(), F.lit(1))
    return lines


def text_to_deliveries(
    spark: SparkSession, text_df: DataFrame, directory: str
) -> tuple[DataFrame, DataFrame]:
    """Convert whole files read by Spark's text source into landing files and numbered lines."""
    files, lines = _number_lines(spark, text_df, source_file_id(), F.lit(1))
    return _to_landing_files(files, directory), lines


def source_file_id() -> Column:
    """Return the ID of the row's source file. Works with any file source."""
    return F.xxhash64("_metadata.file_path", "_metadata.file_modification_time")


def _to_landing_files(files: DataFrame, directory: str) -> DataFrame:
    root = FileSystem(files.sparkSession, directory).full_path(directory)
    # Spark reports paths as URIs, where `+` is literal. Escape it so it is not decoded as a space.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    epoch_micros = F.unix_micros("_metadata.file_modification_time")
    modified_at = F.timestamp_add(
        "MICROSECOND", epoch_micros, F.expr("TIMESTAMP_NTZ'1970-01-01'")
    )
    return files.select(
        source_file_id().alias("file_id"),
        F.lit(root).alias("bucket_name"),
        F.substr(path, F.lit(len(root) + 2)).alias("object_key"),
        F.col("_metadata.file_size").alias("size_bytes"),
        modified_at.alias("arrived_at"),
    )


def _number_lines(
    spark: SparkSession, text_df: DataFrame, file_id: Column, first_line: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each file's `_metadata` and its lines, numbered per file without shuffling them.

    A task reads its file block in order, so row IDs are consecutive within a block. Materializing
    the lines makes those IDs stable and converts unsplittable gzip to Parquet that can be read in
    parallel. Each line number is then the row ID plus a constant per-block offset.
    """
    columns = [
        "_metadata.*",
        "monotonically_increasing_id() AS row_id",
        "value AS line_text",
    ]
    lines = materialize(text_df.selectExpr(*columns), spark)
    block_keys = ["file_path", "file_block_start"]
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    preceding_lines = F.sum("lines").over(file_window) - F.col("lines")
    blocks = materialize(
        lines.groupBy(*block_keys, "file_size", "file_modification_time")
        .agg(F.min("row_id").alias("first_id"), F.count("*").alias("lines"))
        .withColumn(
            "_metadata", F.struct("file_path", "file_size", "file_modification_time")
        )
        .withColumns(
            {
                "file_id": file_id,
                "offset": first_line + preceding_lines - F.col("first_id"),
            }
        )
    )
    offsets = broadcast_if_small(blocks.select(*block_keys, "file_id", "offset"))
    numbered_lines = lines.join(offsets, block_keys).selectExpr(
        "file_id", "row_id + offset AS line_no", "line_text"
    )
    return blocks.filter("file_block_start = 0"), numbered_lines
