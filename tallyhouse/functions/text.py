"""String expressions. *Blank* means null, empty or only spaces."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether the string is blank; never null."""
    return null_to_empty(F.trim(text)) == ""


def first_nonblank(*texts: Column | str) -> Column:
    """Return the first non-blank string, trimmed, or null if all are blank."""
    return F.coalesce(*(empty_to_null(F.trim(text)) for text in texts))


def normalize_identifier(text: Column | str) -> Column:
    """Trim and uppercase an identifier for comparison. Blank values become null."""
    return F.upper(first_nonblank(text))


def equals_ignoring_case(text: Column | str, value: str) -> Column:
    """Return whether the string equals `value`, ignoring case; false for null."""
    return F.lower(text).eqNullSafe(value.lower())


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def fill_template(template: str, **fields: Column) -> Column:
    """Substitute `fields` into the template's `{name}` placeholders.

    The template is parsed before substitution, so braces in the substituted values are preserved.
    Raises `ValueError` if a placeholder has no matching field.
    """
    parts = re.split(r"\{(\w+)\}", template)
    unknown_fields = sorted(set(parts[1::2]) - set(fields))
    if unknown_fields:
        raise ValueError(
            f"The template names unknown fields: {', '.join(unknown_fields)}"
        )
    return F.concat(
        *(
            null_to_empty(fields[part]) if i % 2 else F.lit(part)
            for i, part in enumerate(parts)
        )
    )
