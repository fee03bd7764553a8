"""Exact arithmetic on monetary amounts and quantities.

Tolerance checks use decimal multiplication instead of division, so values exactly at a threshold
are classified correctly. Division by zero returns null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendtrail.settings import Number

MONEY = "decimal(13,2)"
MONEY_TOTAL = "decimal(23,2)"
QUANTITY = "decimal(13,3)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def decimal_literal(number: Number) -> Column:
    """Build a decimal literal from the number's string form, so values like 0.1 are exact."""
    return F.lit(Decimal(str(number)))


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(value, F.lit(0))


def money_total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio as a double."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded percentage as a double."""
    return ratio(as_column(numerator) * 100, denominator)


def percent_true(flag: Column | str) -> Column:
    """Return the percentage of a group's non-null flags that are true; null if all are null."""
    return percent(F.count_if(flag), F.count(flag))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Return the exact ratio of counts, amounts or quantities, rounded half away from zero.

    Spark rounds decimal division to a limited scale, so double rounding can round up a value just
    below the midpoint. Truncating to ``scale + 1`` decimal places first avoids this.
    """
    scale_factor = 10 ** (scale + 1)
    scaled = as_column(numerator).cast("decimal(29,5)") * scale_factor
    divisor = as_column(denominator).cast("decimal(26,5)")
    truncated = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return F.round(truncated / scale_factor, scale)


def rounded_percent(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Return the exact percentage, rounded half away from zero, as a double."""
    return rounded_ratio(as_column(numerator) * 100, denominator, scale).cast("double")


def mean_amount(total: Column | str, count: Column | str) -> Column:
    """Return the mean amount, rounded to two decimal places."""
    return rounded_ratio(total, count, 2).cast(MONEY)


def mean_days(total: Column | str, count: Column | str) -> Column:
    """Return the mean number of days, rounded to one decimal place."""
    return rounded_ratio(total, count, 1).cast("double")


def exceeds_tolerance(
    actual: Column | str, expected: Column | str, tolerance: Number
) -> Column:
    """Check whether the deviation from ``expected`` strictly exceeds the relative tolerance."""
    expected = as_column(expected)
    return F.abs(as_column(actual) - expected) > decimal_literal(tolerance) * F.abs(
        expected
    )
