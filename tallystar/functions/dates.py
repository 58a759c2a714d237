"""Date keys and calendar helpers.

A date key is an integer in yyyymmdd format. Reports can derive a fact's calendar attributes from
its key, which avoids a join with the time dimension.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date: Column | str) -> Column:
    """Convert a date to its yyyymmdd key, e.g. 2022-01-05 to 20220105."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def date_from_key(key: Column) -> Column:
    """Convert a yyyymmdd key to a date."""
    year = F.floor(key / 10_000).cast("int")
    return F.make_date(year, month_from_key(key), F.pmod(key, F.lit(100)))


def month_from_key(key: Column | str) -> Column:
    """Extract the month (1 to 12) from a date key."""
    return (F.pmod(key, F.lit(10_000)) / 100).cast("int")


def quarter_from_key(key: Column | str) -> Column:
    """Extract the calendar quarter (1 to 4) from a date key."""
    return F.ceil(month_from_key(key) / 3).cast("int")


def quarter_index(year: Column, quarter: Column) -> Column:
    """Return quarters since the start of year 0, for differences across year boundaries."""
    return year * 4 + quarter - 1


def month_index(year: Column, month: Column) -> Column:
    """Return months since the start of year 0, for differences across year boundaries."""
    return year * 12 + month - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return F.make_date(
        F.floor(index / 12).cast("int"), F.pmod(index, F.lit(12)) + 1, F.lit(1)
    )


def iso_date(date: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date.cast("string")


def in_year(date: Column, year: int) -> Column:
    """Check whether a date falls in ``year``, using a range to allow predicate pushdown."""
    return ~before_year(date, year) & before_year(date, year + 1)


def before_year(date: Column, year: int) -> Column:
    """Check whether a date is before January 1 of ``year``."""
    return date < F.make_date(F.lit(year), F.lit(1), F.lit(1))
