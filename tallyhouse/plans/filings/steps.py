"""Write steps for the filing load, one per output table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import null_to_zero
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.paths import parent_folder
from tallyhouse.functions.sql_text import literal
from tallyhouse.functions.text import fill_template
from tallyhouse.operators.joins import broadcast_if_small, join_to_lookup
from tallyhouse.operators.merge import filter_new_rows
from tallyhouse.plans.filings.lines import (
    get_line_errors,
    stage_valid_lines,
    cast_staged_rows,
)
from tallyhouse.plans.filings.names import staging_file_name
from tallyhouse.plans.filings.screening import (
    PARTITION_COLUMNS,
    LINEAGE_COLUMNS,
    filter_loadable,
)
from tallyhouse.plans.filings.settings import FilingSettings
from tallyhouse.sources.files import ARRIVAL_ORDER
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Commit, Partition

STAGE = "stage"
MART = "mart"
ERROR_LOG = "error_log"
QUARANTINE = "quarantine"
FILE_AUDIT = "file_audit"
PRODUCTS = "products"
OUTBOX = "outbox"


@dataclass(frozen=True)
class Batch:
    """Inputs to one load: all `filings`, the `current` subset, and their `checked` lines."""

    filings: DataFrame
    current: DataFrame
    checked: DataFrame
    settings: FilingSettings
    load_time: datetime

    def lines_of(self, filings: DataFrame, condition: str = "true") -> DataFrame:
        """Filter the checked lines by `condition` and join them to the given filings."""
        return join_to_lookup(
            self.checked.filter(condition), filings, "file_id", prune_scan=False
        )

    def staged(
        self, filings: DataFrame, names: Iterable[str] | None = None
    ) -> DataFrame:
        """Return the given filings' valid lines, with a string column for each requested field."""
        valid_lines = self.lines_of(
            filings.select(*LINEAGE_COLUMNS).drop("layout"), "is_good"
        )
        projected = valid_lines.select(*LINEAGE_COLUMNS, "line_no", "line_text")
        return stage_valid_lines(projected, self.settings.format, names)


def write_stage(batch: Batch, commit: Commit, reloaded: bool = False) -> DataFrame:
    """Append the current filings' valid lines to the stage table, with all fields as strings."""
    rows = batch.staged(batch.current).withColumn("reloaded", F.lit(reloaded))
    return commit.append(STAGE, rows, PARTITION_COLUMNS)


def write_mart(batch: Batch, commit: Commit, staged: DataFrame) -> DataFrame:
    """Cast the staged rows to their target types and append them to the mart."""
    return commit.append(
        MART, cast_staged_rows(staged, batch.settings.format), PARTITION_COLUMNS
    )


def write_superseded(batch: Batch) -> DataFrame:
    """Materialize the keyed rows of filings superseded on arrival, for the audit only."""
    superseded = filter_loadable(batch.filings).join(
        batch.current, "file_id", "left_anti"
    )
    return materialize(batch.staged(superseded, names=()))


def remove_filings(
    commit: Commit, filings: DataFrame, partitions: Sequence[Partition]
) -> None:
    """Delete the filings' rows from stage and mart, rewriting only the affected partitions."""
    ids_to_remove = broadcast_if_small(filings.select("file_id"))
    for table in (STAGE, MART) if partitions else ():
        rows = commit.take_partitions(table, partitions)
        commit.append(table, rows.join(ids_to_remove, "file_id", "left_anti"))


def write_error_log(batch: Batch, commit: Commit) -> None:
    """Log each bad line's failing column and value, for filings with a valid name and header."""
    filings_with_errors = batch.filings.filter("bad_lines > 0").select(
        "file_id", "file_name"
    )
    errors = get_line_errors(batch.lines_of(filings_with_errors, "NOT is_good")).select(
        "file_id",
        _line_number(),
        "column_name",
        "file_name",
        "column_type",
        "column_length",
        "raw_value",
        "reason",
        timestamp_literal(batch.load_time).alias("loaded_at"),
    )
    commit.append(ERROR_LOG, errors)


def write_quarantine(batch: Batch, commit: Commit) -> None:
    """Quarantine the raw text of invalid lines and of all data lines in rejected filings."""
    line_fault = F.when(F.col("field_count") == F.col("layout"), "invalid_value")
    reason = F.coalesce("fault", line_fault, F.lit("field_count")).alias("reason")
    rejected_lines = (
        batch.lines_of(batch.filings.select("file_id", "fault", "file_date"))
        .filter("fault IS NOT NULL OR NOT is_good")
        .select("file_id", _line_number(), reason, "line_text", "file_date")
    )
    commit.append(QUARANTINE, rejected_lines, ["file_date"])


def write_file_audit(batch: Batch, commit: Commit, loaded: DataFrame) -> None:
    """Append a parent audit entry for each received file and a child entry for its load.

    The actual count comes from the `loaded` rows as read back, so it exposes any dropped rows.
    """
    last_id = 0
    if commit.store.has(FILE_AUDIT):
        (last_id,) = (
            commit.store.read(FILE_AUDIT).agg(null_to_zero(F.max("audit_id"))).first()
        )
    settings = batch.settings
    entries = (
        batch.filings.filter("fault IS DISTINCT FROM 'bad_name'")
        .join(loaded.groupBy("file_id").count(), "file_id", "left")
        .withColumns(
            {
                "parent_id": F.expr(
                    f"{last_id + 1} + 2 * monotonically_increasing_id()"
                ),
                "landing_path": F.concat_ws(
                    "/", "bucket_name", parent_folder("object_key")
                ),
                "processing_name": staging_file_name(),
            }
        )
        .selectExpr("*", "explode(array(false, true)) AS is_child")
        .selectExpr("*", "is_child AND fault IS NULL AS is_loaded")
        .selectExpr(
            "file_id",
            "if(is_child, 'child', 'parent') AS entry",
            "if(is_child, parent_id + 1, parent_id) AS audit_id",
            "if(is_child, parent_id, NULL) AS parent_audit_id",
            f"if(is_child, {literal(settings.staging_folder)}, landing_path) AS file_path",
            "if(is_child, processing_name, file_name) AS file_name",
            f"{literal(settings.data_stream)} AS data_stream",
            "filer || '_' || asset_class AS sub_data_stream",
            "if(is_loaded, 'DATAMART', 'STAGE') AS process_step",
            "if(is_loaded, good_lines, NULL) AS expected_record_count",
            "if(is_loaded, coalesce(count, 0), NULL) AS actual_record_count",
        )
        .withColumn("stop_time", F.when(F.col("entry") == "child", timestamp_literal()))
    )
    commit.append(FILE_AUDIT, entries)


def write_new_products(batch: Batch, commit: Commit) -> None:
    """Append each new product with all its descriptions from the first filing that reports it."""
    filing_format = batch.settings.format
    product_columns = [field.name for field in filing_format.product_fields]
    product_filings = (
        filter_loadable(batch.filings)
        .filter(F.col("asset_class").isin(*batch.settings.product_classes))
        .filter(F.col("layout") >= filing_format.product_fields[0].position)
    )
    descriptions = materialize(
        cast_staged_rows(
            batch.staged(product_filings, [*product_columns, "rptdt"]), filing_format
        )
        .filter(F.isnotnull("upi") & (F.col("rptdt") == F.col("file_date")))
        .groupBy(*product_columns)
        .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("first_seen"))
    )
    first_seen = descriptions.groupBy("upi").agg(
        F.min("first_seen").alias("first_seen")
    )
    new_upis = filter_new_rows(
        first_seen, commit.store.read(PRODUCTS, "upi string"), ["upi"]
    )
    new_products = descriptions.join(new_upis, ["upi", "first_seen"])
    commit.append(PRODUCTS, new_products.select(*product_columns, "first_seen.file_id"))


def write_notices(batch: Batch, commit: Commit) -> None:
    """Queue a success or failure notification per filing in the outbox for email delivery."""
    succeeded = F.isnull("fault")
    success = batch.settings.success
    failure = batch.settings.failure

    def render_message(success_template: str, failure_template: str) -> Column:
        fields = {"file_name": F.col("file_name"), "errors": F.col("fault")}
        text = F.when(succeeded, fill_template(success_template, **fields))
        return text.otherwise(fill_template(failure_template, **fields))

    notices = batch.filings.select(
        "file_id",
        succeeded.alias("succeeded"),
        render_message(success.subject, failure.subject).alias("subject"),
        render_message(success.body, failure.body).alias("body"),
    )
    commit.append(OUTBOX, notices)


def _line_number() -> Column:
    """Return the user-facing line number, which starts at 1 on the first line after the header."""
    return (F.col("line_no") - 1).alias("line_number")
