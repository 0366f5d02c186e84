"""Date ranges, date dimension keys and load timestamps."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.model.table import TIMESTAMP


@dataclass(frozen=True)
class Period:
    """An inclusive date range.

    Filters use plain range predicates so that they can be pushed down to Parquet for data
    skipping. A predicate such as `year(day) = 2024` cannot be pushed down.
    """

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"the period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a range such as `2024-01-01..2024-03-31`, or a single date."""
        start, _, end = text.partition("..")
        return cls(date.fromisoformat(start), date.fromisoformat(end or start))

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(date(year, month, 1), date(year, month, monthrange(year, month)[1]))

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def ends(self) -> tuple[Column, Column]:
        """The start and end dates as literal columns."""
        return date_literal(self.start), date_literal(self.end)

    @property
    def end_keys(self) -> tuple[Column, Column]:
        """The date dimension keys for the start and end dates."""
        return date_key(date_literal(self.start)), date_key(date_literal(self.end))

    def whole_years(self) -> Period:
        """Return this period expanded to full calendar years."""
        return Period(date(self.start.year, 1, 1), date(self.end.year, 12, 31))

    def contains(self, date_col: ColumnOrName) -> Column:
        return as_column(date_col).between(*self.ends)


def date_literal(day: date) -> Column:
    """Return a date literal, cast from a string to avoid JVM time zone and calendar conversion."""
    return F.lit(day.isoformat()).cast("date")


def date_key(date_col: ColumnOrName) -> Column:
    """Return the date dimension key as a yyyyMMdd integer."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date_col, "yyyy-MM")


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return a timestamp literal, stable across retries and rereads. Defaults to now in UTC."""
    timestamp = timestamp or datetime.now(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat(sep=" ")).cast(TIMESTAMP)
