"""Tests for column expressions, compared with standard library equivalents where available."""

import calendar
import csv
import io
import posixpath
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import dates, display, field_types, paths
from tallyhouse.functions.delimited import to_csv_line, split_fields
from tallyhouse.functions.sql_text import literal
from tallyhouse.functions.text import fill_template
from tallyhouse.sources.tables import create_local_df

RECORDS = st.lists(
    st.lists(st.text('a|," é\n', max_size=6), min_size=1, max_size=5), min_size=30
)


def evaluate(spark, data_type, values, expression):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    RECORDS, st.sampled_from("|,"), st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
)
def test_split_fields_parses_csv_writer_output(spark, records, separator, quoting):
    def serialize_record(record):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=separator, quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    fields = split_fields("value", separator)
    assert evaluate(spark, "string", map(serialize_record, records), fields) == records


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(RECORDS)
def test_to_csv_line_round_trips_through_csv_reader(spark, records):
    lines = evaluate(spark, "array<string>", records, to_csv_line(F.col("value")))
    assert [record or [""] for record in csv.reader(lines)] == records


def test_split_fields_handles_very_long_quoted_field(spark):
    field = 'a"|' * 300_000
    line = 'x|"' + field.replace('"', '""') + '"|'
    assert evaluate(spark, "string", [line], split_fields("value", "|")) == [
        ["x", field, ""]
    ]


@pytest.mark.parametrize(
    ("kind", "fitting", "unfit"),
    [
        (field_types.INT, {"-007": -7}, ["2147483648", "+1", "1.0", " 1", "1\n", "١"]),
        (
            field_types.decimal_type(4, 2),
            {"-9.5": Decimal("-9.5")},
            ["100", "1.005", "1.", "1e1"],
        ),
        (
            field_types.DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-1", "2024"],
        ),
        (
            field_types.TIMESTAMP,
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            ["2024-03-10", "2024-03-10 24:00:00", "2024-03-10 02:30:00.5"],
        ),
    ],
)
def test_field_types_enforce_strict_formats(spark, kind, fitting, unfit):
    parse_expr = F.expr(
        f"struct({kind.parse_sql('value')} AS v, {kind.misfit_sql('value')} AS bad)"
    )
    actual = evaluate(spark, "string", [None, "", *fitting, *unfit], parse_expr)
    assert [row["v"] for row in actual] == [
        None,
        None,
        *fitting.values(),
        *[None] * len(unfit),
    ]
    assert [row["bad"] for row in actual] == [False] * (2 + len(fitting)) + [
        True
    ] * len(unfit)


def test_month_end_returns_last_weekday(spark):
    months = list(product(range(2020, 2027), range(1, 13)))
    expected = [
        date(
            year,
            month,
            max(max(week[:5]) for week in calendar.monthcalendar(year, month)),
        )
        for year, month in months
    ]
    days = [date(year, month, 9) for year, month in months]
    assert evaluate(spark, "date", days, dates.month_end("value")) == expected
    assert dates.month_ends_between(days[0], days[-1]) == expected[:-1]


def test_stem_and_extension_match_splitext(spark):
    names = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("a.", repeat=length)
    ]
    parts = evaluate(
        spark, "string", names, F.array(paths.stem("value"), paths.extension("value"))
    )
    assert parts == [list(posixpath.splitext(name)) for name in names]


def test_sanitize_name_avoids_collisions_and_path_traversal(spark):
    values = ["R1", "", "..", "a/b", "a_b", "a b", "_a", "é", "x" * 300, "x" * 301]
    names = evaluate(spark, "string", values, paths.sanitize_name(F.col("value")))
    assert names[0] == "R1"
    assert len(set(names)) == len(values)
    assert all(
        name[0] not in "._" and "/" not in name and len(name) < 100 for name in names
    )


def test_display_formats_round_half_up(spark):
    amounts = [Decimal("1234566.50"), Decimal("0.49"), None]
    formatted = evaluate(spark, "decimal(38,2)", amounts, display.whole_amount("value"))
    assert formatted == ["1,234,567", "0", None]
    formatted = evaluate(
        spark, "double", [0.4705, 1.0, None], display.percentage(F.col("value"))
    )
    assert formatted == ["47.1%", "100.0%", None]


def test_templates_insert_text_literally(spark):
    template_expr = fill_template("{a} and {b}", a=F.col("value"), b=F.lit("x"))
    assert evaluate(spark, "string", ["{b} $1", None], template_expr) == [
        "{b} $1 and x",
        " and x",
    ]
    with pytest.raises(ValueError, match="unknown fields: c"):
        fill_template("{c}")


def test_literals_round_trip_through_sql(spark):
    values = ["it's", "back\\slash\\", "${spark.master}", -3, date(2024, 1, 2)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
