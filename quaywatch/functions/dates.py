"""Helpers for timezone-naive timestamps and free-text date parsing."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaywatch.functions.text import (
    Text,
    first_match,
    has_match,
    truncate_text,
    strip,
    replace_matches,
    evaluate_once,
)

MICROS_PER_SECOND = 1_000_000
_EPOCH = date(1970, 1, 1)

# English month names; three-letter abbreviations are also accepted.
MONTHS = "january february march april may june july august september october november december".split()

_MONTH_NAME = "|".join(f"{month}|{month[:3]}" for month in MONTHS)
_YEAR = "(?!0000)([0-9]{4})"
_NUMBER = "([0-9]{1,2})"

_NAMED_MONTH_PATTERN = rf"(?i)\A({_MONTH_NAME})\s+{_NUMBER},?\s+{_YEAR}\z"

# Numeric date patterns, each mapped to a replacement that rewrites it as year-month-day.
_NUMERIC_DATE_PATTERNS = {
    rf"\A{_NUMBER}/{_YEAR}\z": "$2-$1-1",
    rf"\A{_NUMBER}/{_NUMBER}/{_YEAR}\z": "$3-$1-$2",
    rf"\A{_YEAR}-{_NUMBER}-{_NUMBER}\z": "$1-$2-$3",
}


def timestamp_ntz_lit(value: datetime | date) -> Column:
    """Create a ``timestamp_ntz`` literal that is independent of the session time zone. Dates map to midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_micros(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to epoch microseconds, regardless of the session time zone."""
    return (
        (F.col(timestamp_col) - timestamp_ntz_lit(_EPOCH)).cast("decimal(24,6)")
        * MICROS_PER_SECOND
    ).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``. Inverse of :func:`to_micros`."""
    return F.timestamp_add("MICROSECOND", micros, timestamp_ntz_lit(_EPOCH))


def to_calendar_date(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def _normalize_date_string(text: Column) -> Column:
    month_name, day, year = (
        first_match(text, _NAMED_MONTH_PATTERN, group) for group in (1, 2, 3)
    )
    month = F.array_position(
        F.lit([month[:3] for month in MONTHS]), F.lower(truncate_text(month_name, 3))
    )
    normalized = F.when(
        has_match(text, _NAMED_MONTH_PATTERN), F.concat_ws("-", year, month, day)
    )
    for pattern, replacement in _NUMERIC_DATE_PATTERNS.items():
        normalized = normalized.when(
            has_match(text, pattern), replace_matches(text, pattern, replacement)
        )
    return normalized


def written_date(text: Text) -> Column:
    """Parse a date such as 'May 3, 2026', 'may 3 2026', '5/2026' (first of the month), '5/3/2026' or '2026-5-3'.

    Return null for anything else, such as 'TBD', a month name without a day, a date range or an invalid date.
    """
    return evaluate_once(strip(text), _normalize_date_string).try_cast("date")


def urgency_band(days_left: Column) -> Column:
    """Classify a deadline as 'enforced' (past), 'urgent' (under 30 days), 'soon' (under 60 days) or 'later'."""
    return (
        F.when(days_left < 0, "enforced")
        .when(days_left < 30, "urgent")
        .when(days_left < 60, "soon")
        .when(days_left >= 60, "later")
    )
