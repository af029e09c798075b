"""Load filings into a store, and read, correct and withdraw the stored data.

Stage and mart contain only the rows of each slice's current filing. The `filings` registry
determines the current filing by arrival time, so the mart is independent of load order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import null_to_zero
from tallyhouse.functions.dates import timestamp_literal, utc_now
from tallyhouse.functions.sql_text import between, literal
from tallyhouse.operators.joins import join_to_lookup
from tallyhouse.operators.merge import find_new_files
from tallyhouse.plans.filings import steps
from tallyhouse.plans.filings.lines import validate_lines
from tallyhouse.plans.filings.names import SLICE_KEY
from tallyhouse.plans.filings.screening import (
    PARTITION_COLUMNS,
    validate_filings,
    get_current_filings,
    filter_loadable,
)
from tallyhouse.plans.filings.settings import DEFAULTS, FilingSettings
from tallyhouse.plans.filings.steps import MART, QUARANTINE, STAGE, Batch
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import filter_files_by_prefix
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.store import Commit, TableStore

FILING_REGISTRY = "filings"
PURGE_LOG = "purge_log"


@dataclass(frozen=True)
class Slices:
    """A filter on one file date or a range up to `last_date`, with optional asset class and filer."""

    file_date: date
    asset_class: str | None = None
    filer: str | None = None
    last_date: date | None = None

    def condition(self) -> str:
        """Return the SQL predicate that matches rows in these slices."""
        filters = {"asset_class": self.asset_class, "filer": self.filer}
        predicates = (
            f"{name} = {literal(value)}"
            for name, value in filters.items()
            if value is not None
        )
        date_predicate = between(
            "file_date", self.file_date, self.last_date or self.file_date
        )
        return " AND ".join([date_predicate, *predicates])


@scratch_scope()
def load_filings(
    store: TableStore,
    landing_files: DataFrame,
    lines: DataFrame,
    settings: FilingSettings = DEFAULTS,
    load_time: datetime | None = None,
) -> None:
    """Validate unregistered filings once and write every table from the results.

    All writes share one commit, so each filing is loaded atomically and exactly once.
    """
    arrivals = filter_files_by_prefix(landing_files, settings.landing_prefix)
    load_time = load_time or utc_now()
    with store.commit() as commit:
        arrivals = find_new_files(store, FILING_REGISTRY, arrivals)
        if arrivals is None:
            return
        filings, validated_lines = validate_filings(arrivals, lines, settings)
        filings = commit.append(
            FILING_REGISTRY,
            filings.withColumn("loaded_at", timestamp_literal(load_time)),
        )
        batch = Batch(
            filings,
            _remove_superseded_filings(commit, filings),
            validated_lines,
            settings,
            load_time,
        )
        loaded_rows, superseded_rows, *_ = run_concurrently(
            store.spark,
            lambda: steps.write_mart(batch, commit, steps.write_stage(batch, commit)),
            partial(steps.write_superseded, batch),
            partial(steps.write_error_log, batch, commit),
            partial(steps.write_quarantine, batch, commit),
            partial(steps.write_new_products, batch, commit),
            partial(steps.write_notices, batch, commit),
        )
        written_rows = loaded_rows.select("file_id").union(
            superseded_rows.select("file_id")
        )
        steps.write_file_audit(batch, commit, written_rows)


@scratch_scope()
def reload_quarantine(
    store: TableStore, corrections: DataFrame, settings: FilingSettings = DEFAULTS
) -> None:
    """Move quarantined lines to stage and mart, given `corrections(file_id, line_no, line_text)`.

    A line is reloaded if its filing is current and its correction passes the usual line validation.
    If it has several valid corrections, the minimum `line_text` is used. Registry and audit counts
    are updated, but the error log is not. Other corrections are ignored, so reruns are idempotent.
    """
    with store.commit() as commit:
        current_filings = materialize(_read_current_filings(store))
        quarantined_keys = store.read(QUARANTINE).selectExpr(
            "file_id", "line_number + 1 AS line_no"
        )
        matched_corrections = corrections.join(
            quarantined_keys, ["file_id", "line_no"], "left_semi"
        )
        filing_lookup = current_filings.select("file_id", "file_date", "layout")
        valid_corrections = materialize(
            validate_lines(
                join_to_lookup(matched_corrections, filing_lookup, "file_id"),
                settings.format,
            )
            .filter("is_good")
            .groupBy(*filing_lookup.columns, "line_no", "is_good")
            .agg(F.min("line_text").alias("line_text"))
        )
        partitions = valid_corrections.select("file_date").distinct().collect()
        if not partitions:
            return
        batch = Batch(
            current_filings,
            current_filings,
            valid_corrections.drop("file_date"),
            settings,
            utc_now(),
        )
        loaded_rows = steps.write_mart(
            batch, commit, steps.write_stage(batch, commit, reloaded=True)
        )
        reloaded_keys = valid_corrections.selectExpr(
            "file_id", "line_no - 1 AS line_number"
        )
        partition_rows = commit.take_partitions(QUARANTINE, partitions)
        commit.append(
            QUARANTINE,
            partition_rows.join(reloaded_keys, reloaded_keys.columns, "left_anti"),
        )

        counts = materialize(loaded_rows.groupBy("file_id").count())
        _apply_count_deltas(commit, FILING_REGISTRY, counts, good_lines=1, bad_lines=-1)
        _apply_count_deltas(
            commit,
            steps.FILE_AUDIT,
            counts,
            expected_record_count=1,
            actual_record_count=1,
        )


def read_intake_log(store: TableStore) -> DataFrame:
    """Return each registered filing's fault, or `loadable` along with its invalid line count."""
    return store.read(FILING_REGISTRY).select(
        "file_id",
        "file_name",
        F.coalesce("fault", F.lit("loadable")).alias("outcome"),
        "data_lines",
        F.when(F.isnull("fault"), F.col("bad_lines")).alias("bad_lines"),
    )


def read_stage(store: TableStore) -> DataFrame:
    """Read the staged rows of each slice's current filing."""
    return store.read(STAGE)


def read_mart(store: TableStore, asset_class: str | None = None) -> DataFrame:
    """Read the typed rows of each slice's current filing, optionally filtered by asset class."""
    mart_rows = store.read(MART)
    return (
        mart_rows
        if asset_class is None
        else mart_rows.filter(F.col("asset_class") == asset_class)
    )


def read_line_destinations(store: TableStore, mart_columns: Sequence[str]) -> DataFrame:
    """Return each stored line's `place` (mart or quarantine), with `mart_columns` for mart rows."""
    line_key = ["file_id", "line_no"]
    loaded_rows = store.read(MART).select(
        *line_key, F.lit("mart").alias("place"), "reloaded", *mart_columns
    )
    quarantined_rows = store.read(QUARANTINE).selectExpr(
        "file_id",
        "line_number + 1 AS line_no",
        "'quarantine' AS place",
        "false AS reloaded",
    )
    return loaded_rows.unionByName(quarantined_rows, allowMissingColumns=True)


@scratch_scope()
def withdraw_slices(
    store: TableStore, requests: Sequence[Slices], arrived_before: date = date.max
) -> None:
    """Atomically remove slices from stage and mart, and record their filings in the purge log.

    The registry is unchanged, so superseded filings are not restored, but a later filing can
    repopulate its slice. `arrived_before` stops a repeated request from removing that later filing.
    """
    with store.commit() as commit:
        matched_filings = _read_current_filings(store).filter(
            _matches_any_request(requests)
        )
        to_withdraw = materialize(
            matched_filings.filter(f"arrived_at < {literal(arrived_before)}")
        )
        partitions = to_withdraw.select(*PARTITION_COLUMNS).distinct().collect()
        if partitions:
            steps.remove_filings(commit, to_withdraw, partitions)
            log_entries = to_withdraw.select(
                "file_id", *SLICE_KEY, timestamp_literal().alias("purged_at")
            )
            commit.append(PURGE_LOG, log_entries)


def purge_slices(store: TableStore, requests: Sequence[Slices]) -> DataFrame:
    """Withdraw the requested slices and return every slice's mart row count before and after."""
    current_filings = get_current_filings(store.read(FILING_REGISTRY)).withColumn(
        "purged", _matches_any_request(requests)
    )
    counts_before = materialize(
        _with_row_count(current_filings, store.read(MART), "rows_before")
    )
    withdraw_slices(store, requests)
    counts_after = _with_row_count(counts_before, store.read(MART), "rows_after")
    return counts_after.select(*SLICE_KEY, "rows_before", "rows_after", "purged")


def vacuum_storage(store: TableStore) -> list[str]:
    """Delete the files this application wrote for withdrawn and superseded filings.

    Unused paths from earlier applications are returned instead, for the storage owner to delete.
    """
    return store.free(STAGE) + store.free(MART)


def get_storage_usage(store: TableStore) -> DataFrame:
    """Return each loadable filing's `state` and its row counts across all stage and mart files."""
    filings = filter_loadable(store.read(FILING_REGISTRY))
    state = F.when(F.col("is_withdrawn"), "withdrawn").when(
        F.col("is_current"), "current"
    )
    usage = (
        filings.join(
            _read_purged_file_ids(store).withColumn("is_withdrawn", F.lit(True)),
            "file_id",
            "left",
        )
        .join(
            get_current_filings(filings).selectExpr("file_id", "true is_current"),
            "file_id",
            "left",
        )
        .select("file_id", *SLICE_KEY, state.otherwise("superseded").alias("state"))
    )
    for table in (STAGE, MART):
        usage = _with_row_count(usage, store.read_all_files(table), f"{table}_rows")
    return usage


def reconcile_counts(store: TableStore) -> DataFrame:
    """Return each filing's outcome and line counts. `balanced` is true if the counts reconcile."""
    filings = store.read(FILING_REGISTRY)
    current_ids = get_current_filings(filings).select(
        *SLICE_KEY, F.col("file_id").alias("current_id")
    )
    mart_counts = read_mart(store).groupBy("file_id").count()
    status = F.when(F.col("file_id") == F.col("current_id"), "current").otherwise(
        "superseded"
    )
    outcome = F.coalesce("fault", status)
    expected_count = F.when(outcome == "current", F.col("good_lines")).otherwise(0)
    return (
        filings.join(current_ids, SLICE_KEY, "left")
        .join(mart_counts, "file_id", "left")
        .select(
            "file_id",
            outcome.alias("outcome"),
            "layout",
            "data_lines",
            "good_lines",
            "bad_lines",
            null_to_zero("count").alias("mart_rows"),
            F.when(outcome == "superseded", F.col("current_id")).alias("replaced_by"),
            (null_to_zero("count") == expected_count).alias("balanced"),
        )
    )


def count_table_rows(store: TableStore) -> DataFrame:
    """Count the rows visible to readers in each table written by a full load."""
    log_tables = steps.ERROR_LOG, QUARANTINE, steps.FILE_AUDIT, steps.OUTBOX
    row_counts = (
        store.read(table).agg(
            F.lit(table).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in (FILING_REGISTRY, STAGE, MART, steps.PRODUCTS, *log_tables)
    )
    return reduce(DataFrame.union, row_counts)


def _remove_superseded_filings(commit: Commit, new_filings: DataFrame) -> DataFrame:
    """Remove stored filings superseded by `new_filings` and return the new ones that are current."""
    store = commit.store
    if not store.has(FILING_REGISTRY):
        return materialize(get_current_filings(new_filings))
    existing_filings = get_current_filings(
        store.read(FILING_REGISTRY).join(
            filter_loadable(new_filings), SLICE_KEY, "left_semi"
        )
    )
    candidates = filter_loadable(new_filings).unionByName(
        existing_filings, allowMissingColumns=True
    )
    current_filings = materialize(
        get_current_filings(candidates).join(new_filings, "file_id", "left_semi")
    )
    superseded = materialize(
        existing_filings.join(current_filings, SLICE_KEY, "left_semi")
    )
    steps.remove_filings(
        commit, superseded, superseded.select(*PARTITION_COLUMNS).distinct().collect()
    )
    return current_filings


def _read_purged_file_ids(store: TableStore) -> DataFrame:
    return store.read(PURGE_LOG, "file_id bigint").select("file_id")


def _read_current_filings(store: TableStore) -> DataFrame:
    return get_current_filings(store.read(FILING_REGISTRY)).join(
        _read_purged_file_ids(store), "file_id", "left_anti"
    )


def _matches_any_request(requests: Sequence[Slices]) -> Column:
    return F.expr(
        " OR ".join(f"({request.condition()})" for request in requests) or "false"
    )


def _with_row_count(
    filings: DataFrame, table_rows: DataFrame, count_column: str
) -> DataFrame:
    counts = table_rows.groupBy("file_id").agg(F.count("*").alias(count_column))
    return filings.join(counts, "file_id", "left").fillna({count_column: 0})


def _apply_count_deltas(
    commit: Commit, table: str, counts: DataFrame, **signs: int
) -> None:
    updated_columns = {
        name: F.col(name) + sign * null_to_zero("count") for name, sign in signs.items()
    }
    joined = commit.store.read(table).join(counts, "file_id", "left")
    commit.replace(table, joined.withColumns(updated_columns).drop("count"))
