"""Calendar helpers: month bounds as parameters, typed literals and ranges.

Report periods are computed once from the run date on the driver, then used
as typed literals so that Parquet can skip row groups on time columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO text and return a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_datetime(value: dt.date | dt.datetime | str) -> dt.datetime:
    """Accept a ``date``, ``datetime`` or ISO text and return a ``datetime``."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` away from the month of ``day``."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def month_start(day: dt.date | str) -> dt.date:
    """First day of the month holding ``day``."""
    day = as_date(day)
    return dt.date(day.year, day.month, 1)


def month_bounds(as_of: dt.date | str, months_back: int = 1) -> tuple[dt.date, dt.date]:
    """``[first day of the month months_back before as_of, first day of the next)``."""
    start = add_months(month_start(as_of), -months_back)
    return start, add_months(start, 1)


def months_between(first_month: dt.date | str, last_month: dt.date | str) -> list[dt.date]:
    """Month starts from ``first_month`` to ``last_month``, both included."""
    first, last = month_start(first_month), month_start(last_month)
    out = []
    current = first
    while current <= last:
        out.append(current)
        current = add_months(current, 1)
    return out


def ts_literal(value: dt.date | dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, comparable with zone-less time columns."""
    stamp = as_datetime(value)
    return F.expr(f"TIMESTAMP_NTZ'{stamp.isoformat(sep=' ')}'")


def month_of(col: Column | str) -> Column:
    """First day of the month of a timestamp, as a ``date``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def left_open_month_of(col: Column | str) -> Column:
    """Month start ``m`` such that ``col`` lies in ``(m, next m]``.

    Midnight on the 1st therefore belongs to the month before.
    """
    c = F.col(col) if isinstance(col, str) else col
    shifted = c - F.expr("INTERVAL 1 MICROSECOND")
    return F.trunc(F.to_date(shifted), "month")


# Date display styles used on exports.
DATE_STYLES = {
    "day": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "day_cn": "yyyy年MM月dd日",
    "month_cn": "yyyy年MM月",
}


def format_date(col: Column | str, style: str = "day") -> Column:
    """Format a date or timestamp with one of ``DATE_STYLES`` or a pattern."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, DATE_STYLES.get(style, style))
