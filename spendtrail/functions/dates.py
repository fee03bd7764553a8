"""Date helpers for report labels and calendar month arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendtrail.functions.numbers import as_column

# Upper bound on the cardinality of a date column.
DAYS_IN_CALENDAR = date.max.toordinal()


def year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(as_column(date_col).cast("string"), 1, 7)


def month_number(date_col: Column | str, origin: date) -> Column:
    """Return the offset in calendar months from ``origin`` to ``date_col``."""
    return (F.year(date_col) - origin.year) * 12 + F.month(date_col) - origin.month


def month_start(month_offset: Column | str, origin: date) -> Column:
    """Convert an offset from ``month_number`` to the first day of that month."""
    return F.add_months(F.lit(origin.replace(day=1)), as_column(month_offset))


def months_before(base_date: date, months: int) -> Column:
    """Subtract months from a date, clamping to the last day of the target month."""
    return F.add_months(F.lit(base_date), -months)


def age_in_days(date_col: Column | str, as_of: date) -> Column:
    """Return the days from ``date_col`` to ``as_of``; negative for dates after ``as_of``."""
    return F.datediff(F.lit(as_of), date_col)
