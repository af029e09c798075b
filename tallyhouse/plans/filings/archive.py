"""Archive raw filings as delivered, with one partition directory per filer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import null_to_zero
from tallyhouse.functions.paths import sanitize_name
from tallyhouse.operators.joins import join_to_lookup
from tallyhouse.operators.merge import filter_unloaded_rows
from tallyhouse.plans.filings.names import parse_filing_names
from tallyhouse.plans.filings.settings import DEFAULTS, FilingSettings
from tallyhouse.sources.store import TableStore

ARCHIVED_FILINGS = "archived_filings"
ARCHIVED_LINES = "archived_lines"


def archive_filings(
    store: TableStore,
    landing_files: DataFrame,
    lines: DataFrame,
    settings: FilingSettings = DEFAULTS,
) -> None:
    """Archive each new filing that has a valid file name, loadable or not, with all its lines."""
    validly_named = parse_filing_names(landing_files, settings).filter("name_ok")
    with store.commit() as commit:
        new_filings = filter_unloaded_rows(
            store, ARCHIVED_FILINGS, validly_named, ["file_id"]
        )
        filings = commit.append(ARCHIVED_FILINGS, new_filings.drop("name_ok")).select(
            "file_id",
            "file_name",
            "filer",
            sanitize_name(F.col("filer")).alias("folder"),
        )
        commit.append(
            ARCHIVED_LINES, join_to_lookup(lines, filings, "file_id"), ["folder"]
        )


def summarize_archive(store: TableStore) -> DataFrame:
    """Return filing, line and character counts per filer, with first and last arrival times."""
    filing_stats = (
        store.read(ARCHIVED_FILINGS)
        .groupBy("filer")
        .agg(
            F.count("*").alias("filings"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    line_stats = (
        store.read(ARCHIVED_LINES)
        .groupBy("filer")
        .agg(F.count("*").alias("lines"), F.sum(F.length("line_text")).alias("chars"))
    )
    return filing_stats.join(line_stats, "filer", "left").select(
        "filer",
        "filings",
        null_to_zero("lines").alias("archived_lines"),
        null_to_zero("chars").alias("archived_chars"),
        "first_arrival",
        "last_arrival",
    )
