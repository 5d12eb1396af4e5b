"""Strict parsers for string columns.

Spark's casts trim whitespace and accept partial values such as ``2025`` for a date. Each parser here accepts one
format and returns null for anything else, regardless of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CANONICAL_UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"


def _when_full_match(text: Column, pattern: str, value: Column) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), value)


def format_uuid(digits: Column) -> Column:
    """Format 32 hex digits in the 8-4-4-4-12 UUID layout."""
    return F.regexp_replace(digits, r"\A(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def uuid_digits(text: Column) -> Column:
    """Strip braces and hyphens from an id and lowercase it."""
    return F.lower(F.regexp_replace(text, "[{}-]", ""))


def parse_uuid(text: Column) -> Column:
    """Normalize a UUID to canonical lowercase form. Accepts any case, with or without braces and hyphens."""
    digits = uuid_digits(text)
    already_canonical = _when_full_match(text, _CANONICAL_UUID_PATTERN, text)
    return already_canonical.otherwise(
        _when_full_match(digits, "[0-9a-f]{32}", format_uuid(digits))
    )


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return _when_full_match(text, _DATE_PATTERN, text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with no time zone and up to six fractional digits."""
    return _when_full_match(
        text,
        rf"{_DATE_PATTERN} {_TIME_PATTERN}(?:\.\d{{1,6}})?",
        text.try_cast("timestamp_ntz"),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with no time zone, as found in JSON, truncating to microsecond precision."""
    return _when_full_match(
        text,
        rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.\d+)?",
        text.try_cast("timestamp_ntz"),
    )


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer written as digits with an optional sign."""
    return _when_full_match(text, r"[+-]?\d+", text.try_cast("int"))


def unreadable(text: Column, parsed: Column) -> Column:
    """Flag parse failures: the input is non-null (including an empty string) but the parsed value is null."""
    return text.isNotNull() & parsed.isNull()
