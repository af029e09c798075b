"""Strict parsing of raw input strings into typed values.

A plain cast trims whitespace, rounds numbers and fills in missing parts. The load jobs must reject
such input instead, so each type pairs the cast with a regex for the format it accepts.
"""

from dataclasses import dataclass

# Groups of mutually comparable types.
_TYPE_FAMILIES = (
    {"tinyint", "smallint", "int", "bigint", "float", "double", "decimal"},
    {"date", "timestamp"},
)


@dataclass(frozen=True)
class FieldType:
    """A Spark type, the regex its input must fully match, and its maximum string length.

    The methods take and return SQL expression strings. A filing has hundreds of fields, and one
    `selectExpr` is much faster to build than thousands of `Column` calls.
    """

    sql_type: str
    pattern: str
    length: int

    @property
    def name(self) -> str:
        """The type name used in error logs, without precision or time zone suffix."""
        return _base_type_name(self.sql_type)

    def cast_sql(self, text: str) -> str:
        """Build SQL that casts a string already known to be valid or empty."""
        return f"try_cast(if({text} = '', NULL, {text}) AS {self.sql_type})"

    def parse_sql(self, text: str) -> str:
        """Build SQL that parses a string, returning null if it is null, empty or invalid."""
        matches = rf"{text} RLIKE r'\A(?:{self.pattern})\z'"
        return f"if({matches}, try_cast({text} AS {self.sql_type}), NULL)"

    def convert_sql(self, value: str, value_type: str) -> str:
        """Build SQL that converts a typed value to this type losslessly, or else returns null."""
        if not any(
            {self.name, _base_type_name(value_type)} <= family
            for family in _TYPE_FAMILIES
        ):
            return self.parse_sql(f"string({value})")
        converted = f"try_cast({value} AS {self.sql_type})"
        return f"if(try_cast({converted} AS {value_type}) = {value}, {converted}, NULL)"

    def misfit_sql(self, text: str) -> str:
        """Build a SQL predicate for non-empty strings that fail to parse; never null."""
        return f"if({text} <> '', {self.parse_sql(text)} IS NULL, false)"


def decimal_type(precision: int, scale: int) -> FieldType:
    """Create a decimal type that never rounds: excess integer or fractional digits are invalid."""
    integer_part = f"[0-9]{{1,{precision - scale}}}" if precision > scale else "0"
    fractional_part = f"(?:[.][0-9]{{1,{scale}}})?" if scale else ""
    length = len("-") + max(precision - scale, 1) + (len(".") + scale if scale else 0)
    return FieldType(
        f"decimal({precision},{scale})", f"-?{integer_part}{fractional_part}", length
    )


def _base_type_name(sql_type: str) -> str:
    return sql_type.split("(")[0].removesuffix("_ntz")


_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

SMALLINT = FieldType("smallint", _INTEGER_PATTERN, 6)
INT = FieldType("int", _INTEGER_PATTERN, 11)
BIGINT = FieldType("bigint", _INTEGER_PATTERN, 20)
DOUBLE = FieldType("double", "-?[0-9]+(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?", 24)
BOOLEAN = FieldType("boolean", "(?i)true|false|t|f|yes|no|y|n|1|0", 5)
DATE = FieldType("date", _DATE_PATTERN, 10)
TIMESTAMP = FieldType(
    "timestamp_ntz", f"{_DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", 19
)
