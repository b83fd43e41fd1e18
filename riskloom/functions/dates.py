"""Parsing of dates in mixed formats. Timestamps are timezone-naive and interpreted as UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import strip

_YEAR = r"((?!0000)\d{4})"
_MONTH = r"(0?[1-9]|1[0-2])"
_DAY = r"(\d\d?)"

# Supported date patterns in order of precedence, each with a regex replacement that yields year-month-day.
_DATE_PATTERNS = (
    (f"{_YEAR}-{_MONTH}-{_DAY}", "$1-$2-$3"),
    (f"{_DAY}/{_MONTH}/{_YEAR}", "$3-$2-$1"),
    (f"{_DAY}-{_MONTH}-{_YEAR}", "$3-$2-$1"),
    (f"{_YEAR}/{_MONTH}/{_DAY}", "$1-$2-$3"),
    (f"{_YEAR}/{_DAY}/{_MONTH}", "$1-$3-$2"),
)
_EPOCH_SECONDS_PATTERN = r"\d{9,}"
_MAX_EPOCH_SECONDS = 253_402_300_799
_SECONDS_PER_DAY = 86_400


def _anchor_pattern(pattern: str) -> str:
    return rf"\A\p{{IsWhite_Space}}*{pattern}\p{{IsWhite_Space}}*\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _to_midnight_timestamp(year_month_day: Column) -> Column:
    return year_month_day.try_cast("date").cast("timestamp_ntz")


def _parse_fixed_width_date(text: Column) -> Column:
    """Parse zero-padded dates with no surrounding whitespace by position. This fast path covers about 90% of dates."""
    reordered = F.concat_ws(
        "-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
    )
    iso_date = F.when(text.rlike(r"\A[12]\d{3}-\d\d-\d\d\z"), text)
    return _to_midnight_timestamp(
        iso_date.when(text.rlike(r"\A\d\d([/-])\d\d\1[12]\d{3}\z"), reordered)
    )


def _parse_date_with_regex(text: Column) -> Column:
    candidates = (
        F.when(
            text.rlike(_anchor_pattern(pattern)),
            F.regexp_replace(text, _anchor_pattern(pattern), replacement),
        )
        for pattern, replacement in _DATE_PATTERNS
    )
    return _to_midnight_timestamp(F.coalesce(*candidates))


def _parse_epoch_seconds(text: Column) -> Column:
    seconds = strip(text).try_cast("long")
    is_valid = text.rlike(_anchor_pattern(_EPOCH_SECONDS_PATTERN)) & (
        seconds <= _MAX_EPOCH_SECONDS
    )
    return F.when(is_valid, F.timestamp_add("SECOND", seconds, _epoch()))


def parse_date(text: Column) -> Column:
    """Parse a string to a timestamp, returning null for unsupported formats and invalid dates.

    The format is detected by regex before casting. Trying each format in turn would be much slower,
    because Spark throws and catches an exception for every failed parse.
    """
    return F.coalesce(
        _parse_fixed_width_date(text),
        _parse_epoch_seconds(text),
        _parse_date_with_regex(text),
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return (timestamp - _epoch()).cast("long")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timestamps, unlike ``datediff``, which counts calendar days."""
    return F.floor((end - start).cast("long") / _SECONDS_PER_DAY)


def month_end(timestamp: Column) -> Column:
    """Return the last day of the timestamp's month."""
    return F.last_day(timestamp.cast("date"))
