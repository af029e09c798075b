"""Sums and ratios with explicit null and zero handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def null_to_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """The sum as `decimal(38,2)`; null if there is nothing to add."""
    return F.sum(amount).cast(MONEY_TYPE)


def sum_top_n(amount: Column, n: int) -> Column:
    """Sum the `n` largest amounts in a group as `MONEY_TYPE`.

    This collects the whole group into an array, so limit the group's size first.
    """
    largest = F.slice(F.sort_array(F.collect_list(amount), asc=False), 1, n)
    return F.aggregate(largest, F.lit(0).cast(MONEY_TYPE), lambda acc, x: acc + x)


def add_ignoring_nulls(left: Column, right: Column) -> Column:
    """Add two amounts, ignoring nulls. The result is null only if both are null."""
    return F.coalesce(left + right, left, right)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as an unrounded double, or null if the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
