"""Parse and format lines of delimited text.

Spark's CSV reader needs the field count in advance and pads or truncates lines to match. The load
jobs validate each line's actual field count, so they split lines into arrays instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.sql_text import literal

# Possessive quantifiers prevent regex backtracking and recursion on very long fields.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def split_fields_sql(line: str, separator: str) -> str:
    """Build SQL that splits a line into an array of fields. Empty fields become empty strings.

    A double-quoted field may contain separators and doubled quotes. In any other field a quote is
    an ordinary character. An empty line has one field.
    """
    sep_pattern = re.escape(separator)
    field_pattern = literal(
        f"({_QUOTED_FIELD_PATTERN}|[^{sep_pattern}]*+){sep_pattern}"
    )
    return f"""
        if(contains({line}, '"'),
           transform(
               regexp_extract_all({line} || {literal(separator)}, {field_pattern}),
               piece -> if(startswith(piece, '"') AND endswith(substr(piece, 2), '"'),
                           replace(substr(piece, 2, length(piece) - 2), '""', '"'),
                           piece)),
           split({line}, {literal(sep_pattern)}))
    """


def split_fields(line: str, separator: str) -> Column:
    """Split the named column into an array of fields using `split_fields_sql`."""
    return F.expr(split_fields_sql(line, separator))


def to_csv_line(cells: Column) -> Column:
    """Format a string array as a CSV record, quoting where needed. Nulls become empty fields."""
    return F.array_join(F.transform(cells, _quote), ",", "")


def _quote(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike('[",\r\n]'), quoted).otherwise(cell)
