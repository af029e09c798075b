"""Business calendar helpers.

A *weekday* is Monday to Friday; a *month-end* is the last weekday of a month.
"""

from calendar import monthrange
from datetime import date, datetime, timedelta, timezone
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRIDAY = 4


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing `day`."""
    return F.trunc(day, "month")


def next_month_start(day: Column | str) -> Column:
    """Return the first day of the following month."""
    return F.add_months(month_start(day), 1)


def is_weekday(day: Column | str) -> Column:
    """Return whether `day` is a weekday. Holidays are not excluded."""
    return F.weekday(day) <= _FRIDAY


def month_end(day: Column | str) -> Column:
    """Return the last weekday of the month containing `day`."""
    last_day = F.last_day(day)
    return F.date_sub(last_day, F.greatest(F.weekday(last_day) - _FRIDAY, F.lit(0)))


def is_month_end(
    day: str, start: date | None = None, end: date | None = None
) -> Column:
    """Return whether the named column is a month-end within the date range.

    When both bounds are given, this uses an IN list that can be pushed down to the file scan.
    """
    if start and end:
        return F.col(day).isin(month_ends_between(start, end))
    return in_date_range(day, start, end) & (F.col(day) == month_end(day))


def month_ends_between(start: date, end: date) -> list[date]:
    """Return the month-ends from `start` to `end`, inclusive."""
    months = product(range(start.year, end.year + 1), range(1, 13))
    last_days = (date(*month, monthrange(*month)[1]) for month in months)
    month_ends = (
        day - timedelta(days=max(day.weekday() - _FRIDAY, 0)) for day in last_days
    )
    return [day for day in month_ends if start <= day <= end]


def weekdays_between(start: Column | str, end: Column | str) -> Column:
    """Return an array of the weekdays from `start` to `end`, inclusive."""
    return F.filter(F.sequence(start, end), is_weekday)


def in_date_range(day: str, start: date | None, end: date | None) -> Column:
    """Build a date range filter on the named column that supports predicate pushdown.

    Both bounds are inclusive, and `None` means unbounded.
    """
    after_start = F.lit(True) if start is None else F.col(day) >= start
    before_end = F.lit(True) if end is None else F.col(day) <= end
    return after_start & before_end


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time between two named timestamp columns, in fractional seconds."""
    return (F.col(end) - F.col(start)).cast("decimal(18,6)").cast("double")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all timestamps in the tables."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return a `timestamp_ntz` literal for log rows, defaulting to the current time.

    The value is fixed when the plan is built, so a retried task writes the same timestamp.
    """
    return F.lit((timestamp or utc_now()).isoformat()).cast("timestamp_ntz")
