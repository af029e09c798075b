"""Running aggregates, held in Spark's streaming state and upserted into stored tables.

Partial aggregation reduces a hot key before the shuffle, and its state is a single small row.
Each micro-batch contains the full updated values of the changed keys, so writes are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.merge import KeyedTable, filter_unloaded_rows
from tallyhouse.plans.inventory.runs import get_latest_runs
from tallyhouse.plans.margin.daily import compute_daily_totals
from tallyhouse.plans.quality.product_reports import compute_running_decisions
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import create_empty_df
from tallyhouse.streaming.batches import start_materialized_stream

MARGIN_TOTALS = KeyedTable("margin_daily_totals", ["business_date", "market"])
RUNNING_DECISIONS = KeyedTable("running_decisions", ["audit_id"])
JOB_STATUS = KeyedTable("job_status", ["job_name"])


def stream_margin_totals(
    store: TableStore, accounts_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert totals into `margin_daily_totals`; late rows update their date regardless of age."""
    return _stream_summary_upserts(
        store, MARGIN_TOTALS, compute_daily_totals(accounts_df), interval
    )


def stream_decisions(
    store: TableStore, stage_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each product file's decision into `running_decisions`, based on records staged so far."""
    return _stream_summary_upserts(
        store, RUNNING_DECISIONS, compute_running_decisions(stage_df), interval
    )


def stream_job_status(
    store: TableStore,
    runs_df: DataFrame,
    jobs_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each defined job's latest run and run count (0 if it never ran) into `job_status`."""
    job_names_df = jobs_df.select("job_name")
    status_df = get_latest_runs(
        runs_df.select("job_name", "run_id", "run_state", "started_on")
    ).select(
        "job_name",
        "runs",
        F.col("run_id").alias("last_run_id"),
        F.col("run_state").alias("last_state"),
        F.col("started_on").alias("last_started_on"),
    )
    with store.commit() as commit:
        new_jobs_df = filter_unloaded_rows(
            store, JOB_STATUS.name, job_names_df, ["job_name"]
        )
        if not (store.has(JOB_STATUS.name) and new_jobs_df.isEmpty()):
            initial_status_df = create_empty_df(
                store.spark, status_df.schema
            ).unionByName(
                new_jobs_df.withColumn("runs", F.lit(0)), allowMissingColumns=True
            )
            JOB_STATUS.merge(commit, initial_status_df)
    return _stream_summary_upserts(
        store, JOB_STATUS, status_df, interval, known_keys=job_names_df
    )


def _stream_summary_upserts(
    store: TableStore,
    table: KeyedTable,
    summary_df: DataFrame,
    interval: str | None,
    known_keys: DataFrame | None = None,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        if known_keys is not None:
            batch_df = batch_df.join(known_keys, list(table.keys), "left_semi")
        with store.commit() as commit:
            table.merge(commit, batch_df)

    return start_materialized_stream(
        store, table.name, summary_df, upsert_batch, interval
    )
