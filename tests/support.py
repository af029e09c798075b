"""Test helpers for building small input tables and comparing results with reference SQL."""

import csv
import gzip
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.plain_sql import get_sql_statement
from tallyhouse.sources.schemas import INPUT_SCHEMAS

Rows = Iterable[Mapping | Sequence]


def create_input_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Create an input table DataFrame from named or positional values; omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), StructType.fromDDL(INPUT_SCHEMAS[table_name])
    )


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables to a directory and return its path; unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(_to_arrow_table(table_name, rows), path)


def write_text_file(path: Path, text: str) -> None:
    """Write a text file, compressed if its name ends in `.gz`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = conn.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    table = df.select(*columns or ["*"]).toArrow()
    values = (column.to_pylist() for column in table.columns)
    return sorted(zip(*values, strict=True), key=_nulls_first_key)


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the DataFrame has the columns and rows returned by the named SQL file."""
    columns, expected = run_sql(data_dir, get_sql_statement(query_name))
    assert result_df.columns == columns
    assert_same_rows(collect_sorted_rows(result_df), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding differences."""
    actual = sorted(actual, key=_nulls_first_key)
    expected = sorted(expected, key=_nulls_first_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def csv_records(path: Path) -> list[list[str]]:
    """Read the header and rows from a CSV file or a directory of CSV part files."""
    records = []
    for part_file in sorted(path.glob("*.csv")) if path.is_dir() else [path]:
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records.extend(list(csv.reader(csv_file))[1 if records else 0 :])
    return records


def _to_arrow_table(table_name: str, rows: Rows) -> pyarrow.Table:
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    assert {name for row in row_dicts for name in row} <= set(schema.names)
    return pyarrow.Table.from_pylist(row_dicts, schema)


def _nulls_first_key(value):
    if isinstance(value, tuple | list):
        return 1, tuple(map(_nulls_first_key, value))
    if isinstance(value, dict):
        return _nulls_first_key(list(value.values()))
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (0,) if value is None else (1, value)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float | int | Decimal):
        return (
            math.isclose(ours, theirs, rel_tol=1e-9)
            or math.isnan(ours)
            and math.isnan(theirs)
        )
    return ours == theirs
