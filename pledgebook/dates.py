"""Date range utilities. Billing timestamps are UTC wall-clock values, so no time zone conversion is needed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pledgebook.functions.expressions import literal

HOURS_PER_DAY = 24
HOURS_PER_MONTH = 730
HOURS_PER_YEAR = 8760


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class DateRange:
    """Half-open date range [`start`, `end`). For a report window, `end` is the report date."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"A date range needs at least one day, got {self.start} to {self.end}"
            )

    @classmethod
    def before(cls, end: date, days: int) -> DateRange:
        return cls(end - timedelta(days), end)

    @classmethod
    def starting(cls, start: date, days: int) -> DateRange:
        return cls(start, start + timedelta(days))

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def hours(self) -> int:
        return self.days * HOURS_PER_DAY

    def holds(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether `date_expr` falls within the range."""
        return f"({date_expr} >= {literal(self.start)} AND {date_expr} < {literal(self.end)})"
