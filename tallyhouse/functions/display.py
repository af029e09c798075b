"""Formatting for human-readable reports. Nulls are preserved unless otherwise noted."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_label(day: Column | str) -> Column:
    """Format a date, e.g. `06/28/2024`."""
    return F.date_format(day, "MM/dd/yyyy")


def month_label(day: Column | str) -> Column:
    """Format a date as month and year, e.g. `JUN2024`."""
    return F.upper(F.date_format(day, "MMMyyyy"))


def whole_amount(amount: Column | str) -> Column:
    """Format an amount rounded half up to whole units, e.g. `1,234,568`."""
    return F.format_number(F.round(amount, 0), 0)


def percentage(fraction: Column) -> Column:
    """Format a fraction as a percentage rounded half up to one decimal place, e.g. `47.0%`."""
    # Use decimal arithmetic so that an exact tie such as 0.4705 does not become 47.04999...
    percent = F.round(fraction.cast("decimal(30,14)") * 100, 1)
    return F.concat(percent.cast("string"), F.lit("%"))


def format_timestamp(timestamp: Column) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss`, truncated to seconds, regardless of session time zone."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_yes_no(flag: Column) -> Column:
    """Return `Yes` for true and `No` for false or null."""
    return F.when(flag, "Yes").otherwise("No")
