"""Column expressions shared by the operators."""

from factgrid.functions.time import (
    DAY_MICROS,
    DayWindow,
    DaySet,
    as_date,
    ceil_day,
    utc_day,
    utc_midnight,
    utc_instant,
)

__all__ = [
    "DAY_MICROS",
    "DayWindow",
    "DaySet",
    "as_date",
    "ceil_day",
    "utc_day",
    "utc_midnight",
    "utc_instant",
]
