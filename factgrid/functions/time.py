"""UTC calendar days and day windows.

Every day in this library is a UTC calendar day. Days are derived from the
epoch microseconds of a timestamp, so the result never depends on the session
or machine time zone. Window bounds become timestamp literals, which Spark
pushes down to the Parquet scan as range filters.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: date | str) -> date:
    """Parse 'yyyy-MM-dd' (or pass a date through)."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(value)


def utc_instant(day: date | str, offset: timedelta = timedelta(0)) -> datetime:
    """The UTC instant at midnight of `day`, plus `offset`, as an aware datetime."""
    d = as_date(day)
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc) + offset


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(DAY_MICROS)).cast("int"))


def ceil_day(ts: Column | str) -> Column:
    """The first UTC day whose 00:00:00 is at or after the timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.ceil(micros / F.lit(DAY_MICROS)).cast("int"))


def utc_midnight(day: Column | str, offset_micros: int = 0) -> Column:
    """Timestamp of 00:00:00 UTC on a date column, plus an offset in microseconds."""
    micros = F.unix_date(_col(day)).cast("long") * F.lit(DAY_MICROS) + F.lit(offset_micros)
    return F.timestamp_micros(micros)


@dataclass(frozen=True)
class DayWindow:
    """An inclusive run of UTC days [start, end]."""

    start: date
    end: date

    def __init__(self, start: date | str, end: date | str | None = None):
        s = as_date(start)
        e = as_date(end) if end is not None else s
        if s > e:
            raise ValueError(f"window start {s} is after its end {e}")
        object.__setattr__(self, "start", s)
        object.__setattr__(self, "end", e)

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1

    def days(self) -> list[date]:
        return [self.start + timedelta(days=i) for i in range(self.n_days)]

    def days_array(self) -> Column:
        """array<date> of the window's days, built by the executors, not the driver."""
        return F.sequence(F.lit(self.start), F.lit(self.end))

    def contains(self, day: Column | str) -> Column:
        return _col(day).between(F.lit(self.start), F.lit(self.end))

    def ts_filter(self, ts: Column | str) -> Column:
        """Instants whose UTC day lies in the window; a plain range that reaches the scan."""
        lo = utc_instant(self.start)
        hi = utc_instant(self.end, timedelta(days=1))
        return (_col(ts) >= F.lit(lo)) & (_col(ts) < F.lit(hi))

    def clip(self, day: Column | str) -> Column:
        """Clamp a date column into the window."""
        return F.least(F.greatest(_col(day), F.lit(self.start)), F.lit(self.end))

    def whole_months(self) -> "DayWindow":
        """The smallest window of whole calendar months covering this one."""
        first = self.start.replace(day=1)
        nxt = (self.end.replace(day=1) + timedelta(days=32)).replace(day=1)
        return DayWindow(first, nxt - timedelta(days=1))


@dataclass(frozen=True)
class DaySet:
    """An explicit, small set of UTC days (for restatements)."""

    values: tuple[date, ...]

    def __init__(self, days: Iterable[date | str]):
        object.__setattr__(self, "values", tuple(sorted({as_date(d) for d in days})))

    @property
    def n_days(self) -> int:
        return len(self.values)

    def days(self) -> list[date]:
        return list(self.values)

    def days_array(self) -> Column:
        if not self.values:
            return F.array().cast("array<date>")
        return F.array(*[F.lit(d) for d in self.values])

    def contains(self, day: Column | str) -> Column:
        if not self.values:
            return F.lit(False)
        return _col(day).isin(*self.values)

    def ts_filter(self, ts: Column | str) -> Column:
        if not self.values:
            return F.lit(False)
        span = DayWindow(self.values[0], self.values[-1]).ts_filter(ts)
        return span & self.contains(utc_day(ts))

    def clip(self, day: Column | str) -> Column:
        raise TypeError("a DaySet has no contiguous range to clip to")
