"""Period arithmetic as Column expressions and driver-side date constants.

Window bounds that depend only on the build date are computed once in Python
and enter the plan as date literals, so Catalyst folds them and pushes the
resulting range predicates into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month shift, clamping the day to the target month's length."""
    idx = d.year * 12 + (d.month - 1) + months
    year, month = divmod(idx, 12)
    month += 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last_day))


def quarter_start(d: dt.date) -> dt.date:
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def month_start(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, 1)


def period_start(col: Column | str, grain: str) -> Column:
    """Start of the day, week (Monday), month, quarter or year holding a date."""
    c = F.col(col) if isinstance(col, str) else col
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    if grain == "day":
        return c.cast("date")
    return F.trunc(c, grain)


def quarter_of(col: Column | str) -> Column:
    return period_start(col, "quarter")


def month_of(col: Column | str) -> Column:
    return period_start(col, "month")


@dataclass(frozen=True)
class QtdWindows:
    """Day-matched quarter-to-date windows of a build date.

    ``days`` is the number of completed days of the open quarter; each window
    is the half-open range ``[start, start + days)`` of the open quarter, the
    quarter before it and the same quarter a year earlier. All three are
    empty on the first day of a quarter.
    """

    days: int
    current: tuple[dt.date, dt.date]
    prev_quarter: tuple[dt.date, dt.date]
    prev_year: tuple[dt.date, dt.date]


def qtd_windows(as_of: dt.date) -> QtdWindows:
    q0 = quarter_start(as_of)
    n = (as_of - q0).days
    starts = (q0, add_months(q0, -3), add_months(q0, -12))
    windows = tuple((s, s + dt.timedelta(days=n)) for s in starts)
    return QtdWindows(n, *windows)


def in_range(col: Column | str, start: dt.date | None, end: dt.date | None, end_inclusive: bool = False) -> Column:
    """``start <= col < end`` (or ``<= end``); a missing bound is open."""
    c = F.col(col) if isinstance(col, str) else col
    pred = F.lit(True)
    if start is not None:
        pred = pred & (c >= F.lit(start))
    if end is not None:
        pred = pred & ((c <= F.lit(end)) if end_inclusive else (c < F.lit(end)))
    return pred


def quarters_through(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of all quarters from that of ``first`` to that of ``last``."""
    start = quarter_start(first)
    count = (last.year - start.year) * 4 + (last.month - 1) // 3 - (start.month - 1) // 3 + 1
    return [add_months(start, 3 * k) for k in range(count)]


def quarter_complete(quarter: Column | str, as_of: dt.date) -> Column:
    """True once the quarter has ended on or before the build date."""
    q = F.col(quarter) if isinstance(quarter, str) else quarter
    return F.add_months(q, 3) <= F.lit(as_of)


def rolling_week(col: Column | str, as_of: dt.date) -> Column:
    """'current_week' for the seven days before ``as_of``, 'previous_week' for the seven before those."""
    c = F.col(col) if isinstance(col, str) else col
    cur_start = as_of - dt.timedelta(days=7)
    prev_start = as_of - dt.timedelta(days=14)
    return (
        F.when((c >= F.lit(cur_start)) & (c < F.lit(as_of)), F.lit("current_week"))
        .when((c >= F.lit(prev_start)) & (c < F.lit(cur_start)), F.lit("previous_week"))
    )


def period_label(col: Column | str, style: str) -> Column:
    """Display label of a period start: quarter ``2026 Q3``, month ``Aug 26``, ISO month or day."""
    c = F.col(col) if isinstance(col, str) else col
    formats = {"quarter": "yyyy 'Q'Q", "month": "MMM yy", "iso_month": "yyyy-MM", "iso_day": "yyyy-MM-dd"}
    return F.date_format(c, formats[style])
