"""Strict parsing of raw strings into numbers and dates.

Spark's casts accept far more than the registry does (`1e3`, `2025-1-7`, a time after the date),
so each conversion validates the format first. Invalid input returns null regardless of the
session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, when

from roadledger.functions.text import matches

_NUMBER_PATTERN = " *[+-]?[0-9]+([.][0-9]+)? *"
_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. All other values, including whitespace, are unchanged."""
    return nullif(text, lit(""))


def is_number(text: Column) -> Column:
    """Check for a number of any length, with optional sign, fraction and surrounding spaces."""
    return matches(text, _NUMBER_PATTERN)


def parse_rounded_integer(text: Column, digits: int) -> Column:
    """Parse a number and round half away from zero. Return null if it exceeds `digits` digits."""
    return when(is_number(text), text.try_cast(f"decimal({digits},0)").cast("long"))


def to_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date from year 0001 onward, returning null if it is invalid."""
    return when(matches(text, _ISO_DATE_PATTERN), text.try_cast("date"))
