"""Strict parsers for numeric and timestamp strings. Invalid values return null instead of raising an error.

Spark's casts alone are too permissive: they accept '1d', 'NaN' and a bare year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshape.functions import ColumnOrName, as_column

INTEGER = r"[+-]?[0-9]++"
PLAIN_NUMBER = INTEGER + r"(?:\.[0-9]++)?"
NUMBER = PLAIN_NUMBER + r"(?:[eE][+-]?[0-9]++)?"

# Options for Spark's CSV and JSON writers, which otherwise truncate timestamps to milliseconds.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_YEAR = r"(?!0000)[0-9]{4}"
_TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Every integer of up to 15 digits is exactly representable as a double.
_EXACT_DOUBLE_LIMIT = 1e15


def full_match_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches ``pattern``, otherwise null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return full_match_or_null(text, INTEGER).try_cast("bigint")


def parse_id(text: ColumnOrName) -> Column:
    """Parse an integer ID that may have been exported as a float: '12.0' returns 12, but '12.5' returns null."""
    return F.regexp_extract(text, rf"\A({INTEGER})(?:\.0++)?\z", 1).try_cast("bigint")


def parse_float(text: ColumnOrName) -> Column:
    """Parse a finite double with an optional fractional part and exponent."""
    number = full_match_or_null(text, NUMBER).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def whole_number(number: ColumnOrName) -> Column:
    """Cast a double to bigint if it has no fractional part and is small enough to be exact."""
    number = as_column(number)
    return F.when(
        (F.abs(number) < _EXACT_DOUBLE_LIMIT) & (number == F.rint(number)),
        number.try_cast("bigint"),
    )


def parse_euros(text: ColumnOrName) -> Column:
    """Parse a euro amount such as '12,50 €' as a decimal."""
    return F.translate(
        full_match_or_null(text, "[0-9]++,[0-9]{2} €"), ", €", "."
    ).try_cast("decimal(18,2)")


def parse_time(text: ColumnOrName) -> Column:
    """A time written like '2016-01-31 23:59:00', whatever the session's time zone."""
    return full_match_or_null(
        text, f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}} {_TIME_OF_DAY}"
    ).try_cast("timestamp_ntz")


def parse_day_first_time(text: ColumnOrName) -> Column:
    """A time written like '31/01/2017 23:59:00', whatever the session's time zone."""
    day_first = full_match_or_null(
        text, f"[0-9]{{2}}/[0-9]{{2}}/{_YEAR} {_TIME_OF_DAY}"
    )
    return F.regexp_replace(day_first, "^(..)/(..)/(....)", "$3-$2-$1").try_cast(
        "timestamp_ntz"
    )
