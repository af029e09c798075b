"""Materialize intermediate results on shared storage so they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources.filesystem import FileSystem

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Each row group is read by a single task. Without a row limit, highly compressible data, such as
# duplicates or lines from the same file, would all end up in one row group.
_PARQUET_OPTIONS = {"parquet.block.row.count.limit": "100000"}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder accessible to all executors.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    shared_dir = get_shared_folder(spark)
    fs = FileSystem(spark, shared_dir)
    scope = _scope.get()
    if scope is None:
        return fs.make_temporary_folder(shared_dir, f"tallyhouse-{label}")
    return scope.enter_context(fs.temporary_folder(shared_dir, f"tallyhouse-{label}"))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a `with` block or decorated function when it exits."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back, by default in its own session.

    This truncates the lineage like `checkpoint()`. Using Parquet also provides accurate size
    statistics for join planning and allows column pruning in downstream reads.
    """
    spark = spark or rows.sparkSession
    return _write_and_read(rows, create_scratch_folder(spark, "rows"), spark)


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an operator to materialize its result and delete its intermediate scratch folders."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession, "rows")
        with scratch_scope():
            return _write_and_read(
                operator(rows, *args, **kwargs), folder, rows.sparkSession
            )

    return wrapper


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def checkpoint_preserving_order(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with any schema. Unlike `materialize`, this preserves row order."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory; only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return "file://" + tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach."
    )


def _write_and_read(rows: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    rows.write.mode("append").options(**_PARQUET_OPTIONS).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
