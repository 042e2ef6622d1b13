"""Date and time arithmetic in TIMESTAMP_NTZ, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pledgebook.functions.expressions import literal


def midnight(day: date) -> str:
    return f"CAST({literal(day)} AS TIMESTAMP_NTZ)"


def truncate_to_day(timestamp: str) -> str:
    return f"CAST({timestamp} AS DATE)"


def truncate_to_month(timestamp: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc({truncate_to_day(timestamp)}, 'month')"


def month_sequence(first_month: str, last_month: str) -> str:
    """Build an inclusive array of month start dates. Spark's `sequence` over months depends on the time zone."""
    month_diff = f"12 * (year({last_month}) - year({first_month})) + month({last_month}) - month({first_month})"
    return f"transform(sequence(0, {month_diff}), later -> add_months({first_month}, later))"


def seconds_between(start: str, end: str) -> str:
    return f"double(CAST({end} - {start} AS DECIMAL(18, 6)))"


def hours_between(start: str, end: str) -> str:
    return f"({seconds_between(start, end)} / 3600)"
