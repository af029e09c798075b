"""Read input tables and build small DataFrames from job configuration."""

from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known input table using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read any table, inferring the schema from its Parquet files."""
    return spark.read.parquet(get_table_path(data_dir, name))


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it requires no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
