"""Calendar parts of wall-clock timestamps and month ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(ts: str | Column) -> Column:
    """``'YYYY-MM'`` of a timestamp, NULL for NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def duration_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Drop-off minus pickup in minutes, fractional, from exact microseconds."""
    return F.timestamp_diff("MICROSECOND", _col(pickup), _col(dropoff)) / F.lit(60_000_000.0)


# A month written as four digits, '-', and 1-9 or 01-12, with no blanks.
MONTH_PATTERN = r"[0-9]{4}-(0[1-9]|1[0-2]|[1-9])"


def valid_month(text: str | Column) -> Column:
    """True when the whole text is a well-formed month; NULL text is not.

    Anchored at the very end of the text, so a trailing line break does not pass.
    """
    return F.coalesce(_col(text).rlike(f"^(?:{MONTH_PATTERN})\\z"), F.lit(False))


def month_start(text: str | Column) -> Column:
    """First day of a well-formed month text, NULL otherwise."""
    t = _col(text)
    return F.when(valid_month(t), F.to_date(F.concat(t, F.lit("-01")), "yyyy-M-dd"))


def months_between_inclusive(start: Column, end: Column) -> Column:
    """Array of first-of-month dates from start to end, both included.

    Empty when start is after end; NULL when either is NULL.
    """
    return F.when(
        start <= end,
        F.sequence(start, end, F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))
