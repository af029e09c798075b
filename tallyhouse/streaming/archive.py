"""Deduplicate an archive during streaming ingestion.

A duplicate may arrive years after the original, so rows are checked against the stored archive.
Also keeping the archive in streaming state would double the storage required.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.duplicates import content_columns, deduplicate_with_counts
from tallyhouse.operators.merge import VERSION_COLUMN, KeyedTable
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Commit, TableStore
from tallyhouse.streaming.batches import start_materialized_stream

DEDUPLICATED_TABLE = "distinct_rows"
DUPLICATES_TABLE = "displaced_rows"


def stream_deduplicated_rows(
    store: TableStore, stream_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep the row with the highest id in each duplicate group, with the group size in `copies`.

    Every other row is logged once in `displaced_rows`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.commit() as commit:
            if commit.claim_batch(DEDUPLICATED_TABLE, batch_id):
                _merge_duplicates(commit, batch_df)

    return start_materialized_stream(
        store, DEDUPLICATED_TABLE, stream_df, process_batch, interval
    )


def build_deduplicated_table(df: DataFrame) -> KeyedTable:
    """Define the deduplicated table, keyed by `report_date` and the content columns of `df`."""
    content_cols = content_columns(df.drop("report_date", "copies", VERSION_COLUMN))
    return KeyedTable(DEDUPLICATED_TABLE, ["report_date", *content_cols])


def _merge_duplicates(commit: Commit, df: DataFrame) -> None:
    table = build_deduplicated_table(df)
    new_df = df.withColumn("copies", F.lit(1).cast("bigint"))
    combined_df = materialize(table.read_matching(commit.store, new_df)).unionByName(
        new_df
    )
    deduplicated_df = table.merge(
        commit, deduplicate_with_counts(combined_df, counted=True)
    )
    duplicates_df = combined_df.join(
        deduplicated_df.select("id"), "id", "left_anti"
    ).drop("copies")
    commit.append(
        DUPLICATES_TABLE, duplicates_df.withColumn("displaced_at", timestamp_literal())
    )
