"""Render Python values and names as Spark SQL, for predicates that are stored or built in bulk."""

from collections.abc import Iterable
from datetime import date

Literal = str | int | date


def literal(value: Literal) -> str:
    """Format a value as a SQL literal."""
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    # Escape `$` because Spark applies variable substitution to `${...}` in SQL text.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def to_sql_literals(values: Iterable[Literal]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def identifier(name: str) -> str:
    """Quote a column name so that dots and spaces are treated as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def between(column: str, low: Literal, high: Literal) -> str:
    """Build an inclusive range predicate on the column; never null."""
    name = identifier(column)
    return f"({name} IS NOT NULL AND {name} >= {literal(low)} AND {name} <= {literal(high)})"
