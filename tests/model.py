"""An independent model of the calendar rules, written from the definition
of a years/months/days period between two dates."""

from __future__ import annotations

import calendar
import datetime as dt


def _month_length(year: int, month: int) -> int:
    return calendar.monthrange(year, month)[1]


def add_months(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + (d.month - 1) + n
    y, mo = divmod(m, 12)
    return dt.date(y, mo + 1, min(d.day, _month_length(y, mo + 1)))


def period(start: dt.date, end: dt.date) -> tuple[int, int, int]:
    """(years, months, days) from ``start`` to ``end``; negative when end is earlier."""
    months = (end.year * 12 + end.month) - (start.year * 12 + start.month)
    days = end.day - start.day
    if months > 0 and days < 0:
        months -= 1
        days = (end - add_months(start, months)).days
    elif months < 0 and days > 0:
        months += 1
        days -= _month_length(end.year, end.month)
    years = abs(months) // 12 * (1 if months >= 0 else -1)
    rest = abs(months) % 12 * (1 if months >= 0 else -1)
    return years, rest, days


def age(dob: dt.date, as_of: dt.date) -> int:
    return period(dob, as_of)[0]


def period_days(d: dt.date | None, as_of: dt.date) -> int:
    return 0 if d is None else period(d, as_of)[2]
