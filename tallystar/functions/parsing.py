"""Strict parsing of raw input strings into typed values.

Leading and trailing spaces are ignored. Any other format mismatch returns null instead of raising
or coercing the value. Spark's casts are more lenient (tabs, exponents, trailing text after a
date), so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.schemas import PRICE

# Number and date formats used in the source files.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_US_DATE_PATTERN = r"\A *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) *\z"
_MONTH_NAME_DATE_PATTERN = r"\A *[A-Za-z]{3} [0-9]{1,2} (?!0000)[0-9]{4} *\z"


def parse_int(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_bigint(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``-2.50``, rounding to six places with ties away from zero."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(PRICE))


def parse_us_date(text: Column) -> Column:
    """Parse a valid month-first date with optional zero padding: ``1/5/2022`` or ``01/05/2022``."""
    year_first = F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    return F.when(text.rlike(_US_DATE_PATTERN), year_first.try_cast("date"))


def parse_month_name_date(text: Column) -> Column:
    """Parse a valid date such as ``Feb 03 2019``; the month name is case-insensitive."""
    return F.when(
        text.rlike(_MONTH_NAME_DATE_PATTERN), F.try_to_date(F.trim(text), "MMM d yyyy")
    )


def parse_rep_code(text: Column) -> Column:
    """Extract the id from a rep code: ``r42``, ``42`` and ``r0042`` all return 42."""
    return parse_bigint(_remove_first_occurrence(text, "r"))


def parse_percent(text: Column) -> Column:
    """Parse a percentage as a fraction: ``7%`` returns 0.07. Values above 100% are allowed."""
    return parse_decimal(_remove_first_occurrence(text, "%")).cast("double") / 100


def _remove_first_occurrence(text: Column, character: str) -> Column:
    return F.regexp_replace(text, rf"\A([^{character}]*){character}", "$1")
