"""Date column expressions: compact dates, calendar age and period days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carefeed.schema import COMPAT, check_mode

# Eight ASCII digits: any year, month 01-12, day 01-31.
_COMPACT_DATE = r"^[0-9]{4}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])\z"


def is_compact_date(s: Column) -> Column:
    """True when ``s`` is a valid ``yyyyMMdd`` text (year 0000 is not)."""
    return F.coalesce(s.rlike(_COMPACT_DATE) & (F.substring(s, 1, 4) != "0000"), F.lit(False))


def compact_date(s: Column) -> Column:
    """``yyyyMMdd`` text to a date; NULL when malformed.

    A day past the end of its month (``20230230``) is clamped to the month's
    last day, as a lenient calendar resolver does.
    """
    exact = F.try_to_date(s, "yyyyMMdd")
    month_start = F.try_to_date(F.concat(F.substring(s, 1, 6), F.lit("01")), "yyyyMMdd")
    return F.when(is_compact_date(s), F.coalesce(exact, F.last_day(month_start)))


def as_of_date(as_of=None) -> Column:
    """A date literal for ``as_of``; today (fixed once per query) when None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of)


def _month_gap(d: Column, as_of: Column) -> Column:
    return (F.year(as_of) - F.year(d)) * 12 + F.month(as_of) - F.month(d)


def _day_gap(d: Column, as_of: Column) -> Column:
    return F.dayofmonth(as_of) - F.dayofmonth(d)


def age_years(dob: Column, as_of=None) -> Column:
    """Completed calendar years from ``dob`` to ``as_of``.

    Truncates toward zero, so a birth date three months ahead gives 0 and
    one fifteen months ahead gives -1.
    """
    a = as_of_date(as_of)
    encoded = (F.year(a) - F.year(dob)) * 10000 + (F.month(a) - F.month(dob)) * 100 + _day_gap(dob, a)
    # The quotient of two integers; the cast truncates it toward zero.
    return (encoded / F.lit(10000)).cast("int")


def period_days(d: Column, as_of=None) -> Column:
    """Days part of the calendar period from ``d`` to ``as_of``.

    What is left after whole years and months are removed, between -30 and
    30; 0 when ``d`` is NULL. A date exactly a year back gives 0.
    """
    a = as_of_date(as_of)
    m = _month_gap(d, a)
    k = _day_gap(d, a)
    return (
        F.when(d.isNull(), F.lit(0))
        .when((m > 0) & (k < 0), F.datediff(a, F.add_months(d, m - 1)))
        .when((m < 0) & (k > 0), k - F.dayofmonth(F.last_day(a)))
        .otherwise(k)
        .cast("int")
    )


def elapsed_days(d: Column, as_of=None) -> Column:
    """Days from ``d`` to ``as_of``, negative for a later date, 0 when NULL."""
    return F.coalesce(F.datediff(as_of_date(as_of), d), F.lit(0)).cast("int")


def days_since(d: Column, as_of=None, mode: str = COMPAT) -> Column:
    """Days since last consultation: the period's days part, or elapsed days."""
    return period_days(d, as_of) if check_mode(mode) == COMPAT else elapsed_days(d, as_of)


def last_consulted(raw: Column, open_date: Column, mode: str = COMPAT) -> Column:
    """Last consultation date of a feed record.

    NULL when field 5 is empty. Otherwise, in ``compat`` mode, the open date
    (field 5 is only tested for emptiness, which is how existing staging rows
    were loaded); in ``corrected`` mode field 5
    itself as a compact date.
    """
    if check_mode(mode) == COMPAT:
        return F.when(raw != "", open_date)
    return F.when(raw != "", compact_date(raw))
