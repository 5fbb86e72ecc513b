"""Strict string parsers. Invalid input returns null instead of failing the job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    try_add,
    try_multiply,
    when,
)

_WHITESPACE = r"\p{IsWhite_Space}*+"
_INTEGER = rf"{_WHITESPACE}([+-]?[0-9]++){_WHITESPACE}"
_DECIMAL = rf"{_WHITESPACE}([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?){_WHITESPACE}"
_CLOCK = rf"\A{_INTEGER}:{_INTEGER}(?::|\z)"
_TWO_DIGIT_CLOCK = r"\A[0-9]{2}:[0-9]{2}\z"
_ISO_DATE = r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})\z"


def _extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, allowing surrounding whitespace."""
    return _extract_or_null(text, rf"\A{_INTEGER}\z").try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a finite double in plain or scientific notation; null for ``NaN``, ``-``, ``1e999``."""
    number = _extract_or_null(text, rf"\A{_DECIMAL}\z").try_cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ISO format, such as ``2026-02-07``."""
    return _extract_or_null(text, _ISO_DATE).try_cast("date")


def parse_clock_seconds(clock: Column) -> Column:
    """Convert ``MM:SS`` to seconds. Neither field is capped, and extra fields are ignored."""
    minutes, seconds = (
        _extract_or_null(clock, _CLOCK, group).try_cast("bigint") for group in (1, 2)
    )
    fallback_seconds = try_add(try_multiply(minutes, lit(60)), seconds)
    mm, ss = (clock.substr(start, 2).try_cast("bigint") for start in (1, 4))
    return when(clock.rlike(_TWO_DIGIT_CLOCK), mm * 60 + ss).otherwise(fallback_seconds)
