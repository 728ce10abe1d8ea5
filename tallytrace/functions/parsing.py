"""Strict parsers for numbers, timestamps and flags in string columns.

Malformed input returns null. Results don't depend on the session time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_date, when

from tallytrace.schema import LINE_AMOUNT

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A *{_MANTISSA} *\z"
_ANY_NUMBER = rf"\A *{_MANTISSA}(?:[eE][+-]?[0-9]++)? *\z"
_INTEGER = r"\A *[+-]?[0-9]++ *\z"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# String values accepted as true.
_TRUE_FLAGS = ("true", "True", "1")


def blank_to_null(col_name: str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(col(col_name) != "", col(col_name))


def parse_amount(text: Column, decimal_type: str = LINE_AMOUNT) -> Column:
    """Parse a decimal amount, rounding to cents half away from zero. Return null on overflow."""
    amount = text.try_cast(decimal_type)
    # Rescaling a decimal such as 1e-999999999 would take minutes, so near-zero values skip the cast.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    scientific_amount = when(is_near_zero, lit(0).cast(decimal_type)).otherwise(amount)
    return when(text.rlike(_PLAIN_NUMBER), amount).when(
        text.rlike(_ANY_NUMBER), scientific_amount
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a finite double."""
    value = text.try_cast("double")
    return when(text.rlike(_ANY_NUMBER) & (F.abs(value) < float("inf")), value)


def parse_whole_number(text: Column) -> Column:
    """Parse an integer, allowing an optional sign and surrounding spaces."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_flag(value: Column) -> Column:
    """Return 1 if a string, boolean or integer flag is true, and 0 otherwise."""
    return when(value.cast("string").isin(*_TRUE_FLAGS), 1).otherwise(0)


def at_time_of_day(date: Column, text: Column) -> Column:
    """Combine ``date`` and an ``HH:MM:SS`` string into a UTC timestamp."""
    return when(text.rlike(rf"\A{_TIME}\z"), _build_timestamp(date, text))


def parse_datetime(text: Column, separator: str) -> Column:
    """Parse a UTC timestamp formatted as ``YYYY-MM-DD``, a single separator character and ``HH:MM:SS``."""
    timestamp = _build_timestamp(
        text.substr(1, 10).try_cast("date"), text.substr(12, 8)
    )
    return when(text.rlike(rf"\A{_DATE}{separator}{_TIME}\z"), timestamp)


def _build_timestamp(date: Column, time: Column) -> Column:
    hours, minutes, seconds = (
        time.substr(start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return timestamp_seconds(
        unix_date(date).cast("bigint") * 86400 + hours * 3600 + minutes * 60 + seconds
    )
