"""Target table schemas and transformation rules.

Rules take a string as input. A string result must match the target type's format; any other result
is cast. Null and empty string results both load as null. A rule fails for a record if it raises an
error on it, as an invalid cast does in Spark's ANSI mode. A typed value copied without a rule is
converted directly, and fails only if the conversion would be lossy.
"""

import re
from dataclasses import dataclass

from tallyhouse.functions import field_types
from tallyhouse.functions.field_types import DATE, FieldType, decimal_type


@dataclass(frozen=True)
class TargetColumn:
    """A target column with its data type (None for strings) and constraints."""

    name: str
    type: FieldType | None = None
    required: bool = False
    bounds: tuple[int, int] | None = None
    max_length: int | None = None


CUSTOMERS = "customer_master"

DECLARED_TABLES = {
    CUSTOMERS: (
        TargetColumn("customer_id", required=True),
        TargetColumn("customer_name"),
        TargetColumn("birth_date", DATE),
        TargetColumn("country_code"),
        TargetColumn("credit_limit", decimal_type(12, 2), bounds=(0, 1_000_000)),
    ),
}

# Rules supported by every load, mapped from control table syntax to Spark SQL.
STANDARD_RULES = {
    None: "source_column",
    "UPPER(source_column)": "upper(source_column)",
    "TRIM(source_column)": "trim(source_column)",
    "TO_DATE(source_column, 'YYYY-MM-DD')": DATE.parse_sql("source_column"),
}

_TEXT_TYPES = ("varchar", "nvarchar", "char", "text", "string")
_SIMPLE_TYPES = {
    "smallint": field_types.SMALLINT,
    "int": field_types.INT,
    "integer": field_types.INT,
    "bigint": field_types.BIGINT,
    "float": field_types.DOUBLE,
    "double": field_types.DOUBLE,
    "boolean": field_types.BOOLEAN,
    "date": field_types.DATE,
    "timestamp": field_types.TIMESTAMP,
}
_MAX_PRECISION = 38

# Data warehouse date format tokens and their Spark equivalents.
_DATE_FORMAT_TOKENS = {
    "YYYY": "yyyy",
    "MON": "MMM",
    "DD": "dd",
    "HH24": "HH",
    "MI": "mm",
    "SS": "ss",
}
_WAREHOUSE_DATE_PATTERN = re.compile(
    f"'(?=[^']*YYYY)(?:{'|'.join(_DATE_FORMAT_TOKENS)}|MM|[-/.: ])+'"
)


def parse_target_column(name: str, data_type: str | None) -> TargetColumn:
    """A target from a type name such as `varchar(20)` or `decimal(12,2)`; text if there is none."""
    normalized_type = (data_type or "varchar").lower().replace(" ", "")
    if match := re.fullmatch(
        r"([a-z]+)(?:\(([0-9]+)(?:,([0-9]+))?\))?", normalized_type
    ):
        base_type = match[1]
        size = match[2] and int(match[2])
        scale = int(match[3] or 0)
        if base_type in _TEXT_TYPES:
            return TargetColumn(name, max_length=size)
        if base_type in _SIMPLE_TYPES:
            return TargetColumn(name, _SIMPLE_TYPES[base_type])
        if (
            base_type in ("decimal", "numeric")
            and size
            and scale <= size <= _MAX_PRECISION
        ):
            return TargetColumn(name, decimal_type(size, scale))
    raise ValueError(f"The data type {data_type!r} is not known.")


def translate_rule_to_spark_sql(rule: str | None) -> str:
    """Translate a rule and its date formats to a Spark SQL expression over `source_column`."""
    if rule in STANDARD_RULES:
        return STANDARD_RULES[rule]

    def convert_date_format(match: re.Match) -> str:
        return re.sub(
            "|".join(_DATE_FORMAT_TOKENS),
            lambda token: _DATE_FORMAT_TOKENS[token[0]],
            match[0],
        )

    return _WAREHOUSE_DATE_PATTERN.sub(convert_date_format, rule)
