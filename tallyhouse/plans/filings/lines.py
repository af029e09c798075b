"""Parse raw filing lines into validated, staged and typed rows.

These transformations do not shuffle: lines are processed in the task that reads them, so
parallelism scales with the size of a filing. `filings` must contain `file_id` and `layout`; its
other columns are passed through to the lines.

Validation runs inside a SQL lambda. This splits each line only once and keeps the checks out of the
generated code, which would otherwise be too large for the JVM to compile.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.delimited import split_fields_sql
from tallyhouse.functions.sql_text import to_sql_literals
from tallyhouse.operators.joins import join_to_lookup
from tallyhouse.plans.filings.layout import Field, FilingFormat

SPLIT_LINE_SQL = split_fields_sql("line_text", "|")

# The fields that identify a swap, in the order they are concatenated for its record key.
RECORD_KEY_FIELDS = ("usi", "exects", "expdt", "cp1", "cp2", "uti")


def get_data_lines(filings: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of the given filings, excluding headers."""
    return join_to_lookup(lines.filter("line_no > 1"), filings, "file_id")


def good_lines(
    filings: DataFrame, lines: DataFrame, filing_format: FilingFormat
) -> DataFrame:
    """Split lines into `fields`, keeping those with the expected field count and valid types."""
    valid_fields_sql = f"explode(filter(array({SPLIT_LINE_SQL}), fields -> {_is_valid_line_sql(filing_format)})) AS fields"
    return get_data_lines(filings, lines).selectExpr(
        "* EXCEPT (line_text)", valid_fields_sql
    )


def validate_lines(lines: DataFrame, filing_format: FilingFormat) -> DataFrame:
    """Add validation results to lines that have a `layout` column.

    Adds `field_count`, `unfit` (the invalid fields, or null if the count is wrong) and `is_good`.
    """
    field_errors_sql = f"""transform({_invalid_fields_sql(filing_format)}, field -> struct(
        field.column_name, field.column_type, field.column_length,
        get(fields, field.place) AS raw_value))"""
    validation_sql = (
        f"struct(size(fields), if(size(fields) = layout, {field_errors_sql}, NULL))"
    )
    return lines.selectExpr(
        "*",
        f"inline(transform(array({SPLIT_LINE_SQL}), fields -> {validation_sql})) (field_count, unfit)",
    ).selectExpr("*", "array_size(unfit) <=> 0 AS is_good")


def build_staged_rows(
    filings: DataFrame,
    lines: DataFrame,
    filing_format: FilingFormat,
    field_names: Iterable[str] | None = None,
) -> DataFrame:
    """Return valid lines with a `record_key` and one text column per field, truncated to its limit."""
    return _fields_to_columns(
        good_lines(filings, lines, filing_format), filing_format, field_names
    )


def stage_valid_lines(
    valid_lines: DataFrame,
    filing_format: FilingFormat,
    field_names: Iterable[str] | None = None,
) -> DataFrame:
    """Build staged rows like `build_staged_rows`, from lines that have already passed validation."""
    parsed_lines = valid_lines.selectExpr(
        "* EXCEPT (line_text)", f"explode(array({SPLIT_LINE_SQL})) AS fields"
    )
    return _fields_to_columns(parsed_lines, filing_format, field_names)


def cast_staged_rows(staged_rows: DataFrame, filing_format: FilingFormat) -> DataFrame:
    """Cast each typed field in the staged rows to its SQL type."""
    sql_types = {
        field.name: field.type.sql_type for field in filing_format.typed_fields
    }
    return staged_rows.selectExpr(
        *(
            (
                f"CAST({name} AS {sql_types[name]}) AS {name}"
                if name in sql_types
                else name
            )
            for name in staged_rows.columns
        )
    )


def get_line_errors(invalid_lines: DataFrame) -> DataFrame:
    """Return each line's errors: one row for a wrong field count, otherwise one per invalid field."""
    reason = (
        F.when(F.col("field_count") < F.col("layout"), "too_few_fields")
        .when(F.col("field_count") > F.col("layout"), "too_many_fields")
        .otherwise("invalid_value")
    )
    return invalid_lines.select("*", F.inline_outer("unfit"), reason.alias("reason"))


def _fields_to_columns(
    parsed_lines: DataFrame,
    filing_format: FilingFormat,
    field_names: Iterable[str] | None,
) -> DataFrame:
    key_parts = (
        f"trim({_raw_field_sql(field)})"
        for field in filing_format.named(RECORD_KEY_FIELDS)
    )
    return parsed_lines.selectExpr(
        "* EXCEPT (fields)",
        *(
            f"{_staged_field_sql(field, filing_format)} AS {field.name}"
            for field in filing_format.named(field_names)
        ),
        f"md5(upper(concat_ws('', {', '.join(key_parts)}))) AS record_key",
    )


def _raw_field_sql(field: Field) -> str:
    return f"get(fields, {field.position - 1})"


def _staged_field_sql(field: Field, filing_format: FilingFormat) -> str:
    is_null = f"{_raw_field_sql(field)} = ''"
    if layouts_without_field := filing_format.layouts_without(field):
        is_null += f" OR layout IN ({to_sql_literals(layouts_without_field)})"
    value_sql = (
        _raw_field_sql(field)
        if field.type
        else f"substring({_raw_field_sql(field)}, 1, {field.limit})"
    )
    return f"if({is_null}, NULL, {value_sql})"


def _is_valid_line_sql(filing_format: FilingFormat) -> str:
    return f"size(fields) = layout AND size({_invalid_fields_sql(filing_format)}) = 0"


def _invalid_fields_sql(filing_format: FilingFormat) -> str:
    """Build SQL for the index, name, type and length of the `fields` that fail type validation."""
    structs_by_type = defaultdict(list)
    for field in filing_format.typed_fields:
        structs_by_type[field.type].append(
            f"struct({field.position - 1} AS place, '{field.name}' AS column_name, "
            f"'{field.type.name}' AS column_type, {field.type.length} AS column_length)"
        )
    filter_exprs = (
        f"filter(array({', '.join(structs)}), typed -> {field_type.misfit_sql('get(fields, typed.place)')})"
        for field_type, structs in structs_by_type.items()
    )
    return f"concat({', '.join(filter_exprs)})"
