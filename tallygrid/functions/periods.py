"""Reporting windows and time arithmetic.

Ledger timestamps have no time zone, and nothing here converts them to one, so results do not depend on the
session time zone.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    sequence,
    to_date,
    trunc,
)

# Default report date for queries. Scheduled runs pass their own.
REPORT_DATE = date(2025, 6, 15)
FULL_MONTHS_REPORTED = 3


@dataclass(frozen=True)
class DayRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @property
    def last(self) -> date:
        return self.end - timedelta(days=1)

    def days(self) -> list[date]:
        return [
            self.start + timedelta(days=offset)
            for offset in range((self.end - self.start).days)
        ]

    def holds(self, column: str) -> Column:
        """Check whether a date or timestamp column is in the range, in a form that allows predicate pushdown."""
        return (col(column) >= date_literal(self.start)) & (
            col(column) < date_literal(self.end)
        )

    def reaching_back(self, lookback_days: int) -> "DayRange":
        return DayRange(self.start - timedelta(days=lookback_days), self.end)

    def as_array(self) -> Column:
        return sequence(date_literal(self.start), date_literal(self.last))


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def report_window(report_date: date) -> DayRange:
    """Return a report's date range: the previous three full months plus month to date, excluding ``report_date``."""
    return DayRange(month_start(report_date, -FULL_MONTHS_REPORTED), report_date)


def date_literal(day: date) -> Column:
    return expr(f"DATE '{day.isoformat()}'")


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return expr(f"{column} IN ({date_literals})" if date_literals else "false")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the difference in calendar months between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def interval_since_year_one(timestamp: Column) -> Column:
    """Convert a timestamp to the interval since 0001-01-01, which unlike a timestamp can be negated and divided."""
    return timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-duration bucket for a timestamp. Used to split up the rows of skewed accounts."""
    return call_function("div", interval_since_year_one(timestamp), lit(duration))
