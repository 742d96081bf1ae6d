"""Strict parsers for numeric and date strings.

Spark's casts are lenient: they accept ``1.5d`` and ``NaN`` as numbers and ``2020-1`` as a date.
These parsers validate the format first and return null for invalid input, regardless of the
session's ANSI mode and time zone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r" *+[+-]?\d++ *+"
_DECIMAL_PATTERN = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_LOCAL_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}})?"
)
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_DAY_MONTH_YEAR_PATTERN = rf"\d\d?-[A-Za-z]{{3}}-(?:\d\d|{_YEAR_PATTERN})"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_parse_failure(text: Column, parsed: Column) -> Column:
    """Check whether non-null input was parsed to null."""
    return text.isNotNull() & parsed.isNull()


def cast_integer(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer, allowing surrounding spaces."""
    return F.when(_matches_fully(text, _INTEGER_PATTERN), text.try_cast("int"))


def cast_double(text: Column) -> Column:
    """Parse a finite decimal with an optional sign and exponent, allowing surrounding spaces."""
    value = text.try_cast("double")
    return F.when(
        _matches_fully(text, _DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return F.when(_matches_fully(text, _DATE_PATTERN), text.try_cast("date"))


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp as local wall-clock time, ignoring any zone offset."""
    return F.regexp_extract(
        text, rf"\A({_LOCAL_TIMESTAMP_PATTERN}){_ZONE_OFFSET_PATTERN}?\z", 1
    ).try_cast("timestamp_ntz")


def parse_rr_date(text: Column, current_year: int | None = None) -> Column:
    """Parse a date such as ``07-APR-21`` or ``7-Apr-2021`` into a timestamp at midnight.

    Two-digit years resolve to within 50 years of the century boundary nearest ``current_year``:
    for current years 1950 to 2049, 00 to 49 map to 20xx and 50 to 99 map to 19xx.
    """
    century = ((current_year or datetime.date.today().year) + 50) // 100
    text = F.trim(text)
    year = F.substring_index(text, "-", -1)
    year_prefix = (
        F.when(F.length(year) == 4, "-")
        .when(year < "50", f"-{century}")
        .otherwise(f"-{century - 1}")
    )
    parsed_date = F.try_to_date(
        F.concat(F.substring_index(text, "-", 2), year_prefix, year), "d-MMM-yyyy"
    )
    return F.when(_matches_fully(text, _DAY_MONTH_YEAR_PATTERN), parsed_date).cast(
        "timestamp_ntz"
    )
