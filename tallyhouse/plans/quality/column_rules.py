"""Validate any table against a JSON list of column rules in a single scan.

A rule is an object with a `ColumnName`, and optionally an `ExpectedDataType` and `ValidValues`: a
comma-separated list of numbers or single-quoted strings. Values are compared exactly, as strings.
"""

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import null_to_zero
from tallyhouse.functions.sql_text import identifier, to_sql_literals
from tallyhouse.sources.tables import create_empty_df, create_local_df

NO_SUCH_COLUMN = "Column does not exist in the table."
WRONG_TYPE = "Data type does not match."
INVALID_RULE = "Invalid rule."
VALUES_DO_NOT_MATCH = "Not all values match valid values."

_LITERAL_PATTERN = r"'(?:[^']|'')*'|[-+]?[0-9]+(?:\.[0-9]+)?"
_VALUE_LIST_PATTERN = re.compile(
    rf"\s*(?:{_LITERAL_PATTERN})\s*(?:,\s*(?:{_LITERAL_PATTERN})\s*)*"
)


@dataclass(frozen=True)
class ColumnRule:
    """A column validation rule as defined in the JSON document."""

    column_name: str | None
    expected_type: str | None = None
    value_list: str | None = None

    @property
    def values(self) -> list[str]:
        """The allowed values, unquoted."""
        tokens = re.findall(_LITERAL_PATTERN, self.value_list or "")
        return [
            token[1:-1].replace("''", "'") if token[0] == "'" else token
            for token in tokens
        ]

    def fault(self, column_types: dict[str, str]) -> str | None:
        """Return the first rule definition or schema error, if any, without reading data."""
        if self.column_name is None:
            return INVALID_RULE
        if self.column_name not in column_types:
            return NO_SUCH_COLUMN
        type_name = re.split("[(<]", column_types[self.column_name])[0]
        if self.expected_type is not None and self.expected_type.lower() != type_name:
            return WRONG_TYPE
        if self.value_list is not None and not _VALUE_LIST_PATTERN.fullmatch(
            self.value_list
        ):
            return INVALID_RULE
        return None

    @property
    def text_sql(self) -> str:
        """SQL expression that casts the rule's column to a string."""
        return f"string({identifier(self.column_name)})"

    @property
    def is_listed_sql(self) -> str:
        """SQL predicate that checks whether the column value is allowed; null for null input."""
        return f"{self.text_sql} IN ({to_sql_literals(self.values)})"


_JSON_KEYS = ("ColumnName", "ExpectedDataType", "ValidValues")


def parse_rules(document: str) -> list[ColumnRule]:
    """Parse rules from a JSON document. Non-object entries become invalid rules."""
    entries = json.loads(document)
    if not isinstance(entries, list):
        raise ValueError("A rule document must be a JSON array.")

    def get_field(entry: object, name: str) -> str | None:
        value = entry.get(name) if isinstance(entry, dict) else None
        return None if value is None else str(value)

    return [
        ColumnRule(*(get_field(entry, name) for name in _JSON_KEYS))
        for entry in entries
    ]


def serialize_rules(rules: Iterable[ColumnRule]) -> str:
    """Serialize rules to a JSON document."""
    return json.dumps(
        [dict(zip(_JSON_KEYS, vars(rule).values(), strict=True)) for rule in rules]
    )


def value_list(values: Iterable[str]) -> str:
    """Format strings as a quoted, comma-separated `ValidValues` list."""
    return ",".join("'" + value.replace("'", "''") + "'" for value in values)


def failed_rules(table: DataFrame, document: str) -> DataFrame:
    """Return each failed rule with its first error.

    A `ValidValues` check passes if any row has an allowed value, so it only confirms that a feed
    uses the expected codes at all. Use `count_invalid_values` for strict validation.
    """
    rules_df, value_rules = _prepare_rules(table, document)
    match_exprs = (
        f"if(bool_or({rule.is_listed_sql}), {rule_no}, NULL)"
        for rule_no, rule in value_rules.items()
    )
    passed_rule_nos = (
        F.expr(f"array({', '.join(match_exprs)})").cast("array<int>").alias("numbers")
    )
    passed_rules = table.agg(passed_rule_nos).selectExpr("explode(numbers) AS rule_no")
    error = F.coalesce(
        "fault", F.when(F.col("rule_no").isin(*value_rules), VALUES_DO_NOT_MATCH)
    )
    return (
        rules_df.join(passed_rules, "rule_no", "left_anti")
        .select(
            "column_name",
            "expected_data_type",
            F.lit(False).alias("is_valid"),
            error.alias("error_message"),
        )
        .filter(F.isnotnull("error_message"))
    )


def count_invalid_values(table: DataFrame, document: str) -> DataFrame:
    """Return each rule's total and distinct invalid counts and its most frequent invalid value.

    Nulls are not checked. Allowed values collapse into one group per rule, so only invalid values
    are shuffled.
    """
    rules_df, value_rules = _prepare_rules(table, document)
    is_invalid = F.isnotnull("invalid")
    frequency_sort_key = F.struct((-F.col("count")).alias("rarity"), "invalid")
    counts = (
        _validate_values(table, value_rules)
        .groupBy("rule_no", "invalid")
        .count()
        .groupBy("rule_no")
        .agg(
            F.sum("count").alias("checked_values"),
            F.sum(F.when(is_invalid, F.col("count"))).alias("invalid_values"),
            F.count("invalid").alias("distinct_invalid"),
            F.min(F.when(is_invalid, frequency_sort_key))["invalid"].alias(
                "top_invalid"
            ),
        )
    )
    count_columns = ("checked_values", "invalid_values", "distinct_invalid")
    return rules_df.join(counts, "rule_no", "left").select(
        "column_name",
        *(null_to_zero(name).alias(name) for name in count_columns),
        "top_invalid",
        (F.isnull("fault") & F.isnull("top_invalid")).alias("is_valid"),
    )


def _prepare_rules(
    table: DataFrame, document: str
) -> tuple[DataFrame, dict[int, ColumnRule]]:
    """Return a DataFrame of all rules with their errors, and the runnable value rules by number."""
    column_types = dict(table.dtypes)
    checked_rules = [(rule, rule.fault(column_types)) for rule in parse_rules(document)]
    rows = (
        (rule_no, rule.column_name, rule.expected_type, error)
        for rule_no, (rule, error) in enumerate(checked_rules)
    )
    schema = "rule_no int, column_name string, expected_data_type string, fault string"
    value_rules = {
        rule_no: rule
        for rule_no, (rule, error) in enumerate(checked_rules)
        if rule.values and not error
    }
    return create_local_df(table.sparkSession, rows, schema), value_rules


def _validate_values(table: DataFrame, rules: dict[int, ColumnRule]) -> DataFrame:
    """Return one row per non-null value and rule; `invalid` holds the value if not allowed."""
    if not rules:
        return create_empty_df(table.sparkSession, "rule_no int, invalid string")
    check_exprs = (
        f"struct(if({rule.text_sql} IS NULL, NULL, {rule_no}) AS rule_no, "
        f"if({rule.is_listed_sql}, NULL, {rule.text_sql}) AS invalid)"
        for rule_no, rule in rules.items()
    )
    return table.selectExpr(f"inline(array({', '.join(check_exprs)}))").filter(
        "rule_no IS NOT NULL"
    )
