"""Read source files by column name, regardless of file format and column order.

A source's `files` lists the landed files with their `file_format`. A `csv` file has its header on
line 1. Each line of a `json` file is an object with string or null values, and the file's columns
are the union of their keys. A `parquet` file takes its columns from its schema.

Each record has `file_id`, `line_no`, `line_text` and a `sources` struct with one field per required
column, in order and null if missing. `sources` itself is null for a malformed line.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.delimited import split_fields_sql
from tallyhouse.functions.sql_text import identifier, literal, to_sql_literals
from tallyhouse.operators.joins import join_to_lookup
from tallyhouse.operators.reshape import with_computed_once
from tallyhouse.sources.files import (
    filter_files_by_prefix,
    source_file_id,
    list_files,
    read_lines,
)

CSV, JSON, PARQUET = "csv", "json", "parquet"

# Validate flat objects by regex, since Spark also accepts numbers, nested values and trailing text.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_MEMBER = f"{_JSON_STRING}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}(?:{_JSON_STRING}|null){_JSON_WHITESPACE}"
_FLAT_JSON_PATTERN = rf"\A{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}(?:{_JSON_MEMBER}(?:,{_JSON_WHITESPACE}{_JSON_MEMBER})*+)?\}}{_JSON_WHITESPACE}\z"

_FILE_COLUMNS = ["file_id", "object_key", "file_format"]
_LINE_COLUMNS = ["file_id", "line_no", "line_text"]
_IS_JSON_SQL = f"file_format = '{JSON}'"
_CSV_FIELDS_SQL = split_fields_sql("line_text", ",")
_JSON_MAP_SQL = f"if(line_text RLIKE {literal(_FLAT_JSON_PATTERN)}, from_json(line_text, 'map<string,string>'), NULL)"


@dataclass(frozen=True)
class TextSource:
    """CSV and JSON files, and their numbered lines."""

    files: DataFrame
    lines: DataFrame

    def describe(self, files: DataFrame) -> DataFrame:
        """Return `files` with their `columns`, taken from the CSV header or JSON keys."""
        names_sql = f"if({_IS_JSON_SQL}, map_keys({_JSON_MAP_SQL}), {_CSV_FIELDS_SQL})"
        sorted_names_sql = f"sort_array(collect_set(struct(if({_IS_JSON_SQL}, 0, position), name))).name"
        columns_by_file = (
            join_to_lookup(
                self.lines, files.select("file_id", "file_format"), "file_id"
            )
            .filter(f"{_IS_JSON_SQL} OR line_no = 1")
            .selectExpr(
                "file_id", "file_format", f"posexplode({names_sql}) AS (position, name)"
            )
            .groupBy("file_id")
            .agg(F.expr(f"{sorted_names_sql} AS columns"))
        )
        columns = F.coalesce("columns", F.array()).alias("columns")
        return files.join(columns_by_file, "file_id", "left").select(
            *_FILE_COLUMNS, columns
        )

    def records(
        self,
        files: DataFrame,
        required_columns: Sequence[str],
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Parse the records of `files`, as returned by `describe`.

        If `only` is given, parse just those lines from their `line_text`.
        """
        positions = f"transform({_string_array_sql(required_columns)}, name -> int(array_position(columns, name)) - 1)"
        file_layouts = files.selectExpr(
            "file_id",
            "file_format",
            "size(columns) AS width",
            f"{positions} AS positions",
        )
        lines = join_to_lookup(
            self.lines if only is None else only, file_layouts, "file_id"
        )
        parsed = F.struct(
            F.expr(f"if({_IS_JSON_SQL}, {_JSON_MAP_SQL}, NULL) AS json"),
            F.expr(f"if({_IS_JSON_SQL}, NULL, {_CSV_FIELDS_SQL}) AS csv"),
        )
        values = (
            f"nullif(coalesce(parsed.json[{literal(name)}], get(parsed.csv, positions[{i}])), '')"
            for i, name in enumerate(required_columns)
        )
        is_well_formed = "parsed.json IS NOT NULL OR array_size(parsed.csv) = width"
        lines = with_computed_once(
            lines.filter(f"{_IS_JSON_SQL} OR line_no > 1"), "parsed", parsed
        )
        return lines.selectExpr(
            *_LINE_COLUMNS,
            f"if({is_well_formed}, {_struct_sql(values)}, NULL) AS sources",
        )


@dataclass(frozen=True)
class ParquetSource:
    """Parquet files with a common schema, and their rows. Data types are preserved."""

    files: DataFrame
    rows: DataFrame

    def describe(self, files: DataFrame) -> DataFrame:
        """Return `files` with their `columns`, taken from the schema without reading any rows."""
        return files.selectExpr(
            *_FILE_COLUMNS, f"{_string_array_sql(self.rows.columns)} AS columns"
        )

    def records(
        self,
        files: DataFrame,
        required_columns: Sequence[str],
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read the records of `files`, optionally restricted to the rows listed in `only`.

        Only the required columns are read. `line_text` holds them as JSON and is computed lazily.
        """
        values = [
            identifier(n) if n in self.rows.columns else "string(NULL)"
            for n in required_columns
        ]
        rows = self.rows.select(
            source_file_id().alias("file_id"),
            (F.col("_metadata.row_index") + 1).alias("line_no"),
            F.expr(f"{_struct_sql(values)} AS sources"),
        )
        if only is not None:
            rows = rows.join(only, ["file_id", "line_no"], "left_semi")
        fields = (
            F.col(f"sources.at_{i}").alias(name)
            for i, name in enumerate(required_columns)
        )
        row_json = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
        matched_rows = join_to_lookup(rows, files.select("file_id"), "file_id")
        return matched_rows.withColumn("line_text", row_json)


Source = TextSource | ParquetSource


def build_text_source(files: DataFrame, lines: DataFrame) -> TextSource:
    """Build a text source, inferring each file's format from its object key's extension."""
    file_format = F.when(F.col("object_key").endswith(".json"), JSON).otherwise(CSV)
    return TextSource(files.withColumn("file_format", file_format), lines)


def build_landing_source(
    landing_files: DataFrame, lines: DataFrame, table_name: str
) -> TextSource:
    """Build a text source from the landing files in the table's folder."""
    return build_text_source(
        filter_files_by_prefix(landing_files, f"{table_name}/"), lines
    )


def read_source(spark: SparkSession, folder: str, file_format: str) -> Source:
    """Read a folder of `csv`, `json` or `parquet` files as a source."""
    if file_format not in (CSV, JSON, PARQUET):
        raise ValueError(
            f"The format {file_format!r} is not one of csv, json and parquet."
        )
    files = list_files(spark, folder).withColumn("file_format", F.lit(file_format))
    if file_format == PARQUET:
        return ParquetSource(
            files, spark.read.parquet(folder, recursiveFileLookup=True)
        )
    return TextSource(files, read_lines(spark, folder))


def check_file_columns(
    file_metadata: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Add `missing_columns`, `unused_columns` and `can_load` based on each file's `columns`."""
    return file_metadata.selectExpr(
        "*",
        f"array_except({_string_array_sql(required_columns)}, columns) AS missing_columns",
        f"sort_array(array_except(columns, {_string_array_sql(['', *required_columns])})) AS unused_columns",
        f"{has_columns_sql(required_columns)} AS can_load",
    )


def has_columns_sql(required_columns: Sequence[str]) -> str:
    """Return a SQL predicate that checks whether a file's `columns` has every required column."""
    return f"size(array_except({_string_array_sql(required_columns)}, columns)) = 0"


def _string_array_sql(names: Iterable[str]) -> str:
    return f"array({to_sql_literals(names)})::array<string>"


def _struct_sql(values: Iterable[str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS at_{i}' for i, value in enumerate(values))})"
    )
