"""Parse order files with a fixed schema and validate them before merging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.delimited import split_fields
from tallyhouse.functions.field_types import BIGINT, DATE, decimal_type
from tallyhouse.operators.joins import join_to_lookup
from tallyhouse.operators.reshape import with_computed_once
from tallyhouse.sources.files import filter_files_by_prefix

LANDING_PREFIX = "orders/"

# Order file schema. Fields are mapped by position; the header is ignored.
ORDER_FIELDS = {
    "order_id": BIGINT,
    "customer_id": BIGINT,
    "order_date": DATE,
    "total_amount": decimal_type(10, 2),
}
ORDER_VALUE_COLUMNS = [name for name in ORDER_FIELDS if name != "order_id"]

MERGED = "merged"
MALFORMED = "malformed"
DUPLICATE_KEY = "duplicate_key"


def filter_order_files(landing_files: DataFrame) -> DataFrame:
    """Return the landing files under the orders prefix."""
    return filter_files_by_prefix(landing_files, LANDING_PREFIX)


def stage_orders(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed row.

    For a malformed line, all order fields are null and `problem` is either `field_count` or the
    name of the first field that fails type validation.
    """
    data_lines = join_to_lookup(
        lines.filter(F.col("line_no") > 1), files.select("file_id"), "file_id"
    )
    field_exprs = {
        name: f"get(fields, {index})" for index, name in enumerate(ORDER_FIELDS)
    }
    type_checks_sql = " ".join(
        f"WHEN {field_type.misfit_sql(field_exprs[name])} THEN '{name}'"
        for name, field_type in ORDER_FIELDS.items()
    )
    error_sql = f"CASE WHEN size(fields) <> {len(ORDER_FIELDS)} THEN 'field_count' {type_checks_sql} END"
    return (
        with_computed_once(data_lines, "fields", split_fields("line_text", ","))
        .withColumn("problem", F.expr(error_sql))
        .selectExpr(
            "file_id",
            "line_no",
            *(
                f"if(problem IS NULL, {field_type.cast_sql(field_exprs[name])}, NULL) AS {name}"
                for name, field_type in ORDER_FIELDS.items()
            ),
            "problem",
        )
    )


def judge_files(files: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Return each file's `outcome` (`malformed`, `duplicate_key` or `merged`) and line counts.

    A file with a duplicate `order_id` is rejected because it is ambiguous which row to merge.
    """
    file_stats = (
        staged_orders.groupBy("file_id", "order_id")
        .agg(F.count("*").alias("lines"), F.count("problem").alias("problems"))
        .groupBy("file_id")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("sum(problems) AS problems"),
            F.expr("sum(lines) FILTER (WHERE order_id IS NULL) AS keyless"),
            F.expr("max(lines) FILTER (WHERE order_id IS NOT NULL) AS most_per_order"),
        )
    )
    return files.join(file_stats, "file_id", "left").selectExpr(
        "file_id",
        "object_key",
        "arrived_at",
        f"""CASE WHEN problems > 0 THEN '{MALFORMED}'
                 WHEN most_per_order > 1 THEN '{DUPLICATE_KEY}'
                 ELSE '{MERGED}' END AS outcome""",
        "coalesce(lines, 0) AS data_lines",
        f"if(outcome = '{MERGED}', coalesce(keyless, 0), NULL) AS null_keys",
    )


def get_rejection_reasons(staged_orders: DataFrame) -> DataFrame:
    """Return each file's rejection reasons: one row per parse error type or duplicate order ID."""
    return (
        staged_orders.filter(F.isnotnull("problem") | F.isnotnull("order_id"))
        .groupBy(
            "file_id",
            F.coalesce("problem", F.lit(DUPLICATE_KEY)).alias("reason"),
            "order_id",
        )
        .agg(
            F.count("*").alias("lines"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .filter(F.isnull("order_id") | (F.col("lines") > 1))
    )
