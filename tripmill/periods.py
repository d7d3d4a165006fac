"""Month ranges and time windows that define the period a run processes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column

from tripmill.functions.expressions import ColumnOrName, as_column
from tripmill.functions.times import time_literal


def next_month(month: date) -> date:
    """Return the first day of the month after ``month``."""
    return date(month.year + month.month // 12, month.month % 12 + 1, 1)


@dataclass(frozen=True)
class MonthRange:
    """Calendar months from ``first`` to ``last`` inclusive, each represented by its first day."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last.day != 1 or self.last < self.first:
            raise ValueError(f"Not a range of months: {self.first} to {self.last}")

    @classmethod
    def parse(cls, first: str, last: str | None = None) -> MonthRange:
        """Parse a range from ``YYYY-MM`` strings. Omit ``last`` for a single month."""
        return cls(
            date.fromisoformat(f"{first}-01"), date.fromisoformat(f"{last or first}-01")
        )

    @classmethod
    def in_year(cls, year: int, first: int = 1, last: int = 12) -> MonthRange:
        return cls(date(year, first, 1), date(year, last, 1))

    def __iter__(self) -> Iterator[date]:
        month = self.first
        while month <= self.last:
            yield month
            month = next_month(month)

    def __contains__(self, day: date) -> bool:
        return self.first <= day < next_month(self.last)

    def __str__(self) -> str:
        return f"{self.first:%Y%m}-{self.last:%Y%m}"

    def covers(self, day: ColumnOrName) -> Column:
        """Return a predicate that tests whether a date column falls within the range."""
        return (as_column(day) >= self.first) & (as_column(day) < next_month(self.last))

    def window(self) -> TimeWindow:
        return TimeWindow.of_days(self.first, next_month(self.last) - timedelta(days=1))


@dataclass(frozen=True)
class TimeWindow:
    """A wall-clock time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"A window must end after it starts: {self.start} to {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> TimeWindow:
        return cls(datetime.fromisoformat(start), datetime.fromisoformat(end))

    @classmethod
    def of_days(cls, first: date, last: date) -> TimeWindow:
        """Create a window covering the full days from ``first`` to ``last`` inclusive."""
        return cls(
            datetime.combine(first, time()),
            datetime.combine(last, time()) + timedelta(days=1),
        )

    @classmethod
    def of_month(cls, month: date) -> TimeWindow:
        return MonthRange(month, month).window()

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return (self.end - timedelta(microseconds=1)).date()

    def whole_days(self) -> TimeWindow:
        """Return the window expanded to day boundaries."""
        return TimeWindow.of_days(self.first_day, self.last_day)

    def months(self) -> MonthRange:
        """Return the range of months that overlap the window."""
        return MonthRange(self.first_day.replace(day=1), self.last_day.replace(day=1))

    def covers(self, timestamp: ColumnOrName) -> Column:
        """Return a predicate for timestamps within the window that supports Parquet predicate pushdown."""
        return (as_column(timestamp) >= time_literal(self.start)) & (
            as_column(timestamp) < time_literal(self.end)
        )
