"""Staging rows to country rows: conform, enrich, route, audit.

All steps are narrow: one row out per row in (or fewer after routing), no
shuffle, no Python in the hot path.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefeed.functions import age_years, country_key, days_since, route_for
from carefeed.schema import (
    COMPAT,
    COUNTRY_COLUMNS,
    DEFAULT_ROUTES,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
    check_mode,
)

_MISSING_REQUIRED_DATE = "staging row without open_date or dob"


def required_dates_present() -> Column:
    """A predicate that fails the running action on a row lacking a required date.

    Used as a filter rather than a projected column, so it is evaluated even
    when no column is read (a ``count()``).
    """
    missing = F.col("open_date").isNull() | F.col("dob").isNull()
    return F.when(missing, F.raise_error(F.lit(_MISSING_REQUIRED_DATE))).otherwise(F.lit(True))


def conform_staging(df: DataFrame) -> DataFrame:
    """The ten staging columns by name, in order, with their declared types.

    A NULL ``is_active`` becomes false; NULL strings and a NULL
    ``last_consulted_date`` stay NULL; a NULL ``open_date`` or ``dob`` fails
    the job. Extra input columns are dropped.
    """
    casts, check, active = _conform_exprs(id(SparkContext._gateway))
    return df.select(*casts).filter(check).withColumn("is_active", active)


@functools.lru_cache(maxsize=4)
def _conform_exprs(jvm: int) -> tuple[tuple[Column, ...], Column, Column]:
    casts = tuple(F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA.fields)
    return casts, required_dates_present(), F.coalesce(F.col("is_active"), F.lit(False))


def enrich(df: DataFrame, as_of=None, mode: str = COMPAT) -> DataFrame:
    """Add ``age`` and ``days_since_last_consulted`` at ``as_of``.

    ``compat`` gives the days part of the calendar period, ``corrected``
    the elapsed days; both give 0 for a NULL date.
    """
    check_mode(mode)
    if isinstance(as_of, Column):
        return df.withColumns(_derived(as_of, mode))
    return df.withColumns(_cached_derived(as_of, mode, id(SparkContext._gateway)))


def _derived(as_of, mode: str) -> dict[str, Column]:
    return {
        "age": age_years(F.col("dob"), as_of),
        "days_since_last_consulted": days_since(F.col("last_consulted_date"), as_of, mode),
    }


@functools.lru_cache(maxsize=32)
def _cached_derived(as_of, mode: str, jvm: int) -> dict[str, Column]:
    # Built once per as-of date, mode and JVM: expressions refer to columns
    # by name and are reused by every DataFrame.
    return _derived(as_of, mode)


def with_target_table(df: DataFrame, routes: Mapping[str, str] = DEFAULT_ROUTES) -> DataFrame:
    """Add ``target_table`` from the upper-cased country, NULL when unrouted."""
    return df.withColumn("target_table", _route_expr(tuple(sorted(routes.items())), id(SparkContext._gateway)))


@functools.lru_cache(maxsize=32)
def _route_expr(routes: tuple[tuple[str, str], ...], jvm: int) -> Column:
    return route_for(F.col("country"), dict(routes))


def routed(df: DataFrame) -> DataFrame:
    """Rows that reach a country table; the others stay only in staging."""
    return df.filter(F.col("target_table").isNotNull())


def country_rows(
    staging: DataFrame,
    as_of=None,
    mode: str = COMPAT,
    routes: Mapping[str, str] = DEFAULT_ROUTES,
) -> DataFrame:
    """Routed, enriched staging rows: ``target_table`` and the twelve columns.

    Copies are kept: every routed staging row gives one row.
    """
    rows = with_target_table(enrich(conform_staging(staging), as_of, mode), routes)
    return routed(rows).select("target_table", *COUNTRY_COLUMNS)


def enabled_routes(route_codes: DataFrame) -> DataFrame:
    """``country_code``, ``target_table`` of the enabled routes; a row without a country has none."""
    return route_codes.filter(F.col("enabled") & (F.col("country_code") != "")).select(
        F.col("country_code").alias("_route_code"), "target_table"
    )


def route_by_table(df: DataFrame, route_codes: DataFrame) -> DataFrame:
    """Add ``target_table`` by an equi-join of the upper-cased country with
    the enabled routes; unrouted rows are dropped.

    The planner broadcasts the routes if they are small.
    """
    routes = enabled_routes(route_codes)
    keyed = df.withColumn("_route_key", country_key(F.col("country")))
    return keyed.join(routes, keyed["_route_key"] == routes["_route_code"], "inner").drop(
        "_route_key", "_route_code"
    )


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def audit_lines(enriched: DataFrame) -> DataFrame:
    """One ``line`` per enriched row in the console audit format.

    Strings in single quotes (NULL prints null), ISO dates or null, plain
    integers, and no escaping of quotes inside values.
    """
    # Labels of the console audit line, in order, with their columns and
    # whether the value is printed in single quotes.
    parts = [
        ("customerName", "customer_name", True),
        ("customerId", "customer_id", True),
        ("openDate", "open_date", False),
        ("lastConsultedDate", "last_consulted_date", False),
        ("vaccinationId", "vaccination_id", True),
        ("doctorName", "doctor_name", True),
        ("state", "state", True),
        ("country", "country", True),
        ("dateOfBirth", "dob", False),
        ("isActive", "is_active", False),
        ("age", "age", False),
        ("daysSinceLastConsulted", "days_since_last_consulted", False),
    ]
    pieces: list[Column] = [F.lit("Updated Customer : Customer{")]
    for i, (label, column, quoted) in enumerate(parts):
        q = "'" if quoted else ""
        pieces.append(F.lit(f"{', ' if i else ''}{label}={q}"))
        pieces.append(_text(F.col(column)))
        if quoted:
            pieces.append(F.lit("'"))
    pieces.append(F.lit("}"))
    return enriched.select(F.concat(*pieces).alias("line"))
