"""Load files as they arrive. `arrivals_df` is a stream of `landing_files` rows.

Each micro-batch runs a regular batch load. Loads skip registered files and order by arrival time
rather than processing time, so replayed and late batches need no special handling. `read_lines` is
called for every batch because a DataFrame does not see files added after it was created. A file's
lines must be available by the time its arrival record appears.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.filings.load import load_filings
from tallyhouse.plans.filings.settings import DEFAULTS, FilingSettings
from tallyhouse.plans.mapping.control import LoadPlan
from tallyhouse.plans.mapping.load import load_mapped
from tallyhouse.plans.mapping.records import build_landing_source
from tallyhouse.plans.orders.load import load_orders
from tallyhouse.sources.files import text_to_deliveries
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.batches import (
    start_foreach_batch,
    read_text_stream,
    start_materialized_stream,
)

LinesProvider = Callable[[], DataFrame]


def stream_filings(
    store: TableStore,
    arrivals_df: DataFrame,
    read_lines: LinesProvider,
    settings: FilingSettings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate, register and load each incoming filing."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_filings(store, batch_df, read_lines(), settings)

    return start_materialized_stream(
        store, "filings", arrivals_df, process_batch, interval
    )


def stream_orders(
    store: TableStore,
    arrivals_df: DataFrame,
    read_lines: LinesProvider,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each incoming order file into the orders table, or report why it was rejected."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_orders(store, batch_df, read_lines())

    return start_materialized_stream(
        store, "orders", arrivals_df, process_batch, interval
    )


def stream_mapped_files(
    store: TableStore,
    arrivals_df: DataFrame,
    read_lines: LinesProvider,
    plan: LoadPlan,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each file that arrives in the landing folder for the plan's table."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_mapped(
            store, plan, build_landing_source(batch_df, read_lines(), plan.table_name)
        )

    return start_materialized_stream(
        store, plan.table_name, arrivals_df, process_batch, interval
    )


def stream_folder(
    store: TableStore,
    landing_dir: str,
    plans: Sequence[LoadPlan] = (),
    settings: FilingSettings = DEFAULTS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Load plain or gzip files directly from a landing folder, without an arrivals table.

    Files are routed by subfolder to filings, orders or a plan's table. A file's modification time
    is used as its arrival time. Spark reads each path only once, so a redelivered file must use a
    new path.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        arrivals_df, lines_df = text_to_deliveries(store.spark, batch_df, landing_dir)
        load_filings(store, arrivals_df, lines_df, settings)
        load_orders(store, arrivals_df, lines_df)
        for plan in plans:
            load_mapped(
                store,
                plan,
                build_landing_source(arrivals_df, lines_df, plan.table_name),
            )

    stream_df = read_text_stream(store.spark, landing_dir, files_per_batch)
    return start_foreach_batch(
        store, "landing_folder", stream_df, process_batch, interval
    )
