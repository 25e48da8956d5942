"""Date and time helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal (folds to a constant, so it can be pushed to the scan)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def in_month(col: str | Column, year: int, month: int) -> Column:
    """``col`` within the calendar month, as a half-open range.

    Written as ``start <= col < next month`` rather than ``year(col) = y and
    month(col) = m`` so the Parquet reader gets both bounds as pushed filters
    and skips row groups outside the month.
    """
    start, end = month_bounds(year, month)
    c = _c(col)
    return (c >= ntz_literal(start)) & (c < ntz_literal(end))
