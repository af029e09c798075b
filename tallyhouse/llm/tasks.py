"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import run_offsets
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.scratch import get_shared_folder

SLICE_BYTES = 1 << 20

Columns = Sequence[pa.Array | np.ndarray | list]
BatchFunction = Callable[[pa.RecordBatch], Columns]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_slices(
    df: DataFrame,
    func: BatchFunction,
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to row slices containing about `slice_bytes` of string and binary data."""
    schema, build_batch = _make_result_builder(df.sparkSession, schema)

    def process_batches(batches):
        for batch in batches:
            for batch_slice in _slice_batch(batch, slice_bytes):
                yield build_batch(func(batch_slice))

    return df.mapInArrow(process_batches, schema)


def map_whole_groups(
    df: DataFrame, key: str, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by the long-typed `key` column.

    Intended for many small groups. The caller is responsible for bounding the group size.
    """
    schema, build_batch = _make_result_builder(df.sparkSession, schema)

    def process_batches(batches):
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = run_offsets(batch[key].to_numpy())[-2]
            if last_group_start:
                yield build_batch(func(batch[:last_group_start]))
            pending = [batch[last_group_start:]]
        yield from (build_batch(func(batch)) for batch in pending)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_batches, schema)
    )


def map_shards(
    key: str, func: Callable[..., Columns], schema: StructType | str, *dfs: DataFrame
) -> DataFrame:
    """Group one DataFrame or cogroup two by `key`, passing each group to `func` as Arrow tables."""
    schema, build_batch = _make_result_builder(dfs[0].sparkSession, schema)

    def process_group(*tables):
        return pa.Table.from_batches([build_batch(func(*tables))])

    left, *right = (df.groupBy(key) for df in dfs)
    if right:
        return left.cogroup(*right).applyInArrow(
            lambda lhs, rhs: process_group(lhs, rhs), schema
        )
    return left.applyInArrow(lambda table: process_group(table), schema)


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    for start, stop in pairwise(run_offsets(row_sizes.cumsum() // slice_bytes)):
        yield batch[start:stop]


def _make_result_builder(
    spark: SparkSession, schema: StructType | str
) -> tuple[StructType, Callable[[Columns], pa.RecordBatch]]:
    _ship_package(spark)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_array(column, dtype):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        return (
            column.cast(dtype)
            if isinstance(column, pa.Array)
            else pa.array(column, dtype)
        )

    return schema, lambda columns: pa.record_batch(
        list(map(to_arrow_array, columns, arrow_schema.types)), schema=arrow_schema
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                str(path.relative_to(package_dir.parent)), path.read_bytes()
            )
    shared_dir = get_shared_folder(spark)
    fs = FileSystem(spark, shared_dir)
    # Use a unique name: two threads can race here, and Spark rejects duplicate file names.
    zip_path = (
        f"{fs.make_temporary_folder(shared_dir, 'tallyhouse-code')}/{uuid4().hex}.zip"
    )
    fs.write_bytes(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(fs.full_path(zip_path))
    _contexts_with_package.add(spark.sparkContext)
