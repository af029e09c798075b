"""Helpers for reading file streams and processing micro-batches with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.store import TableStore

BatchHandler = Callable[[DataFrame, int], None]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder using the input table's declared schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(INPUT_SCHEMAS[table_name])
        .parquet(folder)
    )


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataFrame:
    """Stream plain or gzip text files from a folder. Files are never split across batches."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .text(folder)
        .select("_metadata", "value")
    )


def start_materialized_stream(
    store: TableStore,
    name: str,
    df: DataFrame,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler` with each batch's new or updated rows and its batch ID.

    Like `start_foreach_batch`, but materializes each batch because handlers read it several times.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(materialize(batch_df, store.spark), batch_id)

    return start_foreach_batch(store, name, df, process_batch, interval)


def start_foreach_batch(
    store: TableStore,
    name: str,
    df: DataFrame,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler` for each micro-batch.

    Without a trigger `interval` such as `5 minutes`, it stops after processing all available data.
    The checkpoint is saved in the store, so the two share a lifecycle. The last batch may be
    replayed after a restart, so `handler` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(scratch_scope()(handler))
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # With the default maxFileAge, Spark skips files over a week older than the latest it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
