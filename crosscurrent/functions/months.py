"""Calendar expressions. Months are indexed from January 2014, so intervals can be computed by subtraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIRST_YEAR = 2014


def calendar_year(date_col: Column | str = "period") -> Column:
    """Return the year of a date, aliased as ``yr``."""
    return F.year(date_col).cast("long").alias("yr")


def month_number(date_col: Column | str = "period") -> Column:
    """Return the number of calendar months since January 2014, ignoring the day of the month."""
    return (F.year(date_col) - _FIRST_YEAR) * 12 + F.month(date_col) - 1


def first_month_number(year: int) -> int:
    """Return the month index for January of the given year."""
    return (year - _FIRST_YEAR) * 12


def month_start(month_index: Column | str) -> Column:
    """Return the first day of the month with the given index."""
    return F.add_months(F.lit(f"{_FIRST_YEAR}-01-01").cast("date"), month_index)


def quarter_end(date_col: Column | str) -> Column:
    """Return the last day of a date's calendar quarter."""
    return F.date_sub(F.add_months(F.trunc(date_col, "quarter"), 3), 1)


def covers_all_months(date_col: Column | str = "period") -> Column:
    """Aggregate: check whether the group has a date in each of the twelve calendar months."""
    return (
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.month(date_col))))
        == 12
    )
