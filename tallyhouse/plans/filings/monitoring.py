"""Delivery and data quality monitoring. `filings` is the registry or `screen_filings` output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import null_to_zero
from tallyhouse.functions.dates import weekdays_between
from tallyhouse.functions.sql_text import to_sql_literals
from tallyhouse.operators.ranking import top_n
from tallyhouse.plans.filings.layout import SWAP_FORMAT, FilingFormat
from tallyhouse.plans.filings.lines import (
    good_lines,
    build_staged_rows,
    cast_staged_rows,
)
from tallyhouse.plans.filings.names import SLICE_KEY
from tallyhouse.plans.filings.screening import get_current_filings, filter_loadable
from tallyhouse.sources.files import ARRIVAL_ORDER
from tallyhouse.sources.scratch import materialize

# A filing is late if it arrives this many calendar days or more after its file date.
DELIVERY_SLA_DAYS = 2

_COMPARED_AMOUNTS = ["notlamtleg1", "valuamt"]


def find_missing_deliveries(filings: DataFrame) -> DataFrame:
    """Return the slices that were `missing`, `unusable` or `late`.

    A filer with a loadable filing for an asset class is expected to file for that class on every
    weekday in the date range of all loadable filings.
    """
    first_date, last_date = (
        filter_loadable(filings).agg(F.min("file_date"), F.max("file_date")).first()
    )
    weekdays = weekdays_between(
        F.lit(first_date).cast("date"), F.lit(last_date).cast("date")
    )
    expected_slices = (
        filter_loadable(filings)
        .select("asset_class", "filer")
        .distinct()
        .withColumn("file_date", F.explode(weekdays))
    )
    delivered_slices = filings.groupBy(*SLICE_KEY).agg(
        F.count("*").alias("filings"),
        F.min(F.when(F.isnull("fault"), F.col("arrived_at"))).alias(
            "first_loadable_at"
        ),
    )
    delivery_lag_days = F.datediff(F.col("first_loadable_at").cast("date"), "file_date")
    problem = (
        F.when(F.isnull("filings"), "missing")
        .when(F.isnull("first_loadable_at"), "unusable")
        .when(delivery_lag_days >= DELIVERY_SLA_DAYS, "late")
    )
    return (
        expected_slices.join(delivered_slices, SLICE_KEY, "left")
        .select(
            *SLICE_KEY,
            problem.alias("problem"),
            null_to_zero("filings").alias("filings"),
            "first_loadable_at",
        )
        .filter(F.isnotnull("problem"))
    )


def profile_fields(
    filings: DataFrame, lines: DataFrame, filing_format: FilingFormat = SWAP_FORMAT
) -> DataFrame:
    """Count populated and truncated values per asset class and field in the current filings."""
    current_filings = get_current_filings(filings).select(
        "file_id", "asset_class", "layout"
    )
    valid_lines = good_lines(current_filings, lines, filing_format)
    is_retired = " OR ".join(
        f"layout = {field_count} AND field_position IN ({to_sql_literals(positions)})"
        for field_count, positions in filing_format.layouts.items()
        if positions
    )
    limits_sql = ", ".join(str(field.limit or "NULL") for field in filing_format.fields)
    is_truncated = F.expr(f"size > element_at(array({limits_sql}), field_position)")
    # Keep the first field even when empty, so its row count gives the total number of lines.
    field_stats = materialize(
        valid_lines.select("asset_class", "layout", F.posexplode("fields"))
        .filter((F.col("pos") == 0) | (F.col("col") != ""))
        .withColumns(
            {"field_position": F.col("pos") + 1, "size": F.nullifzero(F.length("col"))}
        )
        .filter(f"NOT ({is_retired or 'false'})")
        .groupBy("asset_class", "field_position")
        .agg(
            F.count("*").alias("lines"),
            F.count("size").alias("filled"),
            F.max("size").alias("max_length"),
            F.count_if(is_truncated).alias("cut_values"),
        )
    )
    all_fields_sql = ", ".join(
        f"({field.position}, '{field.name}')" for field in filing_format.fields
    )
    return (
        field_stats.filter(F.col("field_position") == 1)
        .selectExpr(
            "asset_class",
            "lines AS mart_rows",
            f"inline(array({all_fields_sql})) AS (field_position, field_name)",
        )
        .join(field_stats, ["asset_class", "field_position"], "left")
        .select(
            "asset_class",
            "field_position",
            "field_name",
            "mart_rows",
            null_to_zero("filled").alias("filled"),
            "max_length",
            null_to_zero("cut_values").alias("cut_values"),
        )
    )


def diff_redeliveries(
    filings: DataFrame, lines: DataFrame, filing_format: FilingFormat = SWAP_FORMAT
) -> DataFrame:
    """Count the added, removed, changed and unchanged swaps in each redelivered slice.

    Only the latest two filings of these slices are read. Swaps are deduplicated within each filing
    by keeping their last line.
    """
    latest_two = top_n(
        filter_loadable(filings), SLICE_KEY, [F.desc(name) for name in ARRIVAL_ORDER], 2
    )

    def max_for_rank(rank: int, value: Column) -> Column:
        return F.max(F.when(F.col("rank") == rank, value))

    filing_struct = F.struct("file_id", "layout", "rank")
    filing_pairs = materialize(
        latest_two.groupBy(*SLICE_KEY)
        .agg(
            max_for_rank(1, filing_struct).alias("current"),
            max_for_rank(2, filing_struct).alias("previous"),
        )
        .filter(F.isnotnull("previous"))
        .withColumn("current_id", F.col("current.file_id"))
    )
    filings_to_compare = filing_pairs.select(
        "current_id", F.inline(F.array("current", "previous"))
    )
    line_struct = F.struct("line_no", F.struct(*_COMPARED_AMOUNTS).alias("amounts"))
    amounts_match = F.col("now.amounts") == F.col("before.amounts")
    change_conditions = {
        "added": F.isnull("before"),
        "removed": F.isnull("now"),
        "changed": ~amounts_match,
        "unchanged": amounts_match,
    }
    change_counts = (
        cast_staged_rows(
            build_staged_rows(
                filings_to_compare, lines, filing_format, _COMPARED_AMOUNTS
            ),
            filing_format,
        )
        .groupBy("current_id", "record_key")
        .agg(
            max_for_rank(1, line_struct).alias("now"),
            max_for_rank(2, line_struct).alias("before"),
        )
        .groupBy("current_id")
        .agg(
            *(
                F.count_if(condition).alias(change_type)
                for change_type, condition in change_conditions.items()
            )
        )
    )
    return filing_pairs.join(change_counts, "current_id", "left").select(
        *SLICE_KEY,
        "current.file_id",
        F.col("previous.file_id").alias("previous_file_id"),
        *(
            null_to_zero(change_type).alias(change_type)
            for change_type in change_conditions
        ),
    )
