"""Date and timestamp expressions, including loan status predicates.

Timestamps are timezone-naive. A date compared with a timestamp is treated as midnight at the start of that day.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit, make_dt_interval, trunc, when

# Sentinel value stored when a date field is left blank during data entry.
BLANK_DATE = date(1900, 1, 1)


def as_of_timestamp(as_of: datetime | None = None) -> Column:
    """Return ``as_of`` (default: now) as a literal. It is evaluated once, so all tasks and retries see one value."""
    return lit((as_of or datetime.now()).isoformat()).cast("timestamp_ntz")


def add_days(timestamp: Column, days: int) -> Column:
    """Add ``days`` to a timestamp, preserving the time of day."""
    return timestamp + make_dt_interval(lit(days))


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def is_open() -> Column:
    return col("date_returned").isNull()


def is_returned() -> Column:
    """True if the loan has a real return date. ``BLANK_DATE`` closes a loan but doesn't make its item available."""
    return col("date_returned").isNotNull() & (col("date_returned") != lit(BLANK_DATE))


def is_late() -> Column:
    """True if the loan was returned after its due date; null while it is open."""
    return col("date_returned") > col("due_date")


def is_overdue(now: Column) -> Column:
    """True if the loan is open and its due date has begun. On the due date itself, it is zero days overdue."""
    return is_open() & (col("due_date") < now)


def is_due_within(now: Column, days: int) -> Column:
    """True if the loan is open and due at most ``days`` from ``now``. Includes all overdue loans."""
    return is_open() & (col("due_date") <= add_days(now, days))


def days_late() -> Column:
    """Return calendar days from due date to return date: negative for an early return, null for an open loan."""
    return datediff("date_returned", "due_date")


def days_overdue(now: Column) -> Column:
    return datediff(now.cast("date"), "due_date")


def loan_duration_days() -> Column:
    """Return calendar days from checkout to return; null if the loan is open or the return predates the checkout."""
    days = datediff("date_returned", "date_taken_out")
    return when(days >= 0, days)
