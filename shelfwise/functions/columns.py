"""Column expressions shared by the jobs.

All are built from Spark's own functions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.schema import MONEY

# Late fee charged for each day a loan comes back after its due date.
DAILY_RATE = Decimal("1.00")


def as_date(value: dt.date | str | Column) -> Column:
    """A date literal (or an existing column) as a DateType column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def month_start(col: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def key_text(*cols: str) -> Column:
    """A key as decimal text, parts joined by ','; null if any part is null."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(","))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def days_between(end: str | Column, start: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.datediff(e, s)


def fee(days: Column, rate: Decimal = DAILY_RATE) -> Column:
    """``days`` x ``rate`` as an exact decimal(10,2)."""
    return (days.cast("decimal(10,0)") * F.lit(rate)).cast(MONEY)


def is_exactly(col: str | Column, value: str) -> Column:
    """True only for an exact, case- and space-sensitive match; never null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.lit(value), F.lit(False))
