"""Feed lines to typed staging rows: detail filter, positional parse, rejects.

Every step is a column expression over the raw ``value`` of each line, so the
whole parse runs as one scan-filter-project stage with no shuffle.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefeed.functions import (
    active_flag,
    compact_date,
    field,
    last_consulted,
    split_stripped,
    strip_whitespace,
    without_trailing_pipes,
)
from carefeed.schema import COMPAT, CORRECTED, STAGING_COLUMNS, check_mode

OK = "ok"
SKIP = "skip"
NO_RECORD_TAG = "no_record_tag"
TOO_FEW_FIELDS = "too_few_fields"
BAD_OPEN_DATE = "bad_open_date"
BAD_LAST_CONSULTED_DATE = "bad_last_consulted_date"
BAD_DOB = "bad_dob"
REJECT_REASONS = (NO_RECORD_TAG, TOO_FEW_FIELDS, BAD_OPEN_DATE, BAD_LAST_CONSULTED_DATE, BAD_DOB)

DETAIL_TAG = "D"
HEADER_TAG = "H"
TRAILER_TAG = "T"
DETAIL_FIELDS = 12

_FIELDS = "_fields"
_DATES = "_dates"


def _jvm_key() -> int:
    """Identity of the running JVM; cached expressions belong to it."""
    return id(SparkContext._gateway)


def computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    A plain projected column would be inlined by predicate pushdown into
    every filter that uses it, repeating the regex and date parsing. The
    output of a generator is an attribute the optimizer cannot inline, so
    exploding a one-element array keeps a single evaluation.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_fields(lines: DataFrame, value: str = "value", keep_stripped: bool = False) -> DataFrame:
    """Add ``_fields``: the whitespace-free line split on pipes.

    The whitespace-free text is computed once and the split reads it, so the
    regular expression runs once per line; ``keep_stripped`` keeps that text
    as ``_stripped``.
    """
    strip_expr, split_expr = _field_exprs(value, _jvm_key())
    stripped = computed_once(lines, "_stripped", strip_expr)
    fields = computed_once(stripped, _FIELDS, split_expr)
    return fields if keep_stripped else fields.drop("_stripped")


@functools.lru_cache(maxsize=16)
def _field_exprs(value: str, jvm: int) -> tuple[Column, Column]:
    # Expressions are immutable and refer to columns by name, so one copy
    # serves every DataFrame; building them costs driver round trips.
    return strip_whitespace(F.col(value)), split_stripped(F.col("_stripped"))


def record_tag() -> Column:
    return field(F.col(_FIELDS), 1)


def _reason(mode: str) -> Column:
    f = F.col(_FIELDS)
    n = F.size(f)
    d = F.col(_DATES)
    chain = (
        F.when(n < 2, F.lit(NO_RECORD_TAG))
        .when(record_tag() != DETAIL_TAG, F.lit(None).cast("string"))
        .when(n < DETAIL_FIELDS, F.lit(TOO_FEW_FIELDS))
        .when(d["open_date"].isNull(), F.lit(BAD_OPEN_DATE))
    )
    if mode == CORRECTED:
        chain = chain.when(
            (field(f, 5) != "") & d["last_consulted_date"].isNull(), F.lit(BAD_LAST_CONSULTED_DATE)
        )
    return chain.when(d["dob"].isNull(), F.lit(BAD_DOB))


def classify_lines(lines: DataFrame, mode: str = COMPAT, keep_fields: bool = False) -> DataFrame:
    """Every input column plus ``outcome`` and the ten typed staging columns.

    ``outcome`` is ``ok`` for a staged detail record, ``skip`` for a line
    whose tag (field 1) is not exactly ``D``, or the first reject reason:
    ``no_record_tag`` (under 2 fields), then for detail lines only
    ``too_few_fields`` (under 12), ``bad_open_date``,
    ``bad_last_consulted_date`` (corrected mode only) and ``bad_dob``.
    The typed columns are meaningful only where ``outcome`` is ``ok``.
    ``keep_fields`` also keeps the split line as ``_fields``.
    """
    return classify_fields(with_fields(lines), lines.columns, mode, keep_fields)


def classify_fields(split: DataFrame, keep: Sequence[str], mode: str = COMPAT, keep_fields: bool = False) -> DataFrame:
    """``classify_lines`` for lines that were split by ``with_fields``; ``keep`` names the columns carried along."""
    dates, outcome, typed, f = _classifier(check_mode(mode), _jvm_key())
    df = computed_once(split, _DATES, dates)
    return df.select(
        *[F.col(c) for c in keep],
        outcome.alias("outcome"),
        *typed,
        *([f] if keep_fields else []),
    )


@functools.lru_cache(maxsize=8)
def _classifier(mode: str, jvm: int) -> tuple[Column, Column, tuple[Column, ...], Column]:
    """The classification expressions of one mode, built once per JVM."""
    f = F.col(_FIELDS)
    raw_lcd = field(f, 5)
    open_date = compact_date(field(f, 4))
    lcd = compact_date(raw_lcd) if mode == CORRECTED else F.lit(None).cast("date")
    dates = F.struct(
        open_date.alias("open_date"),
        lcd.alias("last_consulted_date"),
        compact_date(field(f, 10)).alias("dob"),
    )
    d = F.col(_DATES)
    outcome = F.coalesce(_reason(mode), F.when(record_tag() == DETAIL_TAG, F.lit(OK)).otherwise(F.lit(SKIP)))
    typed = {
        "customer_name": field(f, 2),
        "customer_id": field(f, 3),
        "open_date": d["open_date"],
        "last_consulted_date": (
            last_consulted(raw_lcd, d["open_date"], COMPAT)
            if mode == COMPAT
            else F.when(raw_lcd != "", d["last_consulted_date"])
        ),
        "vaccination_id": field(f, 6),
        "doctor_name": field(f, 7),
        "state": field(f, 8),
        "country": field(f, 9),
        "dob": d["dob"],
        "is_active": active_flag(field(f, 11)),
    }
    return dates, outcome, tuple(typed[c].alias(c) for c in STAGING_COLUMNS), f


def is_rejected(outcome: Column) -> Column:
    return ~outcome.isin(OK, SKIP)


def parse_lines(
    lines: DataFrame,
    mode: str = COMPAT,
    keep: tuple[str, ...] = ("line_id",),
    on_malformed: str = "skip",
) -> DataFrame:
    """Typed staging rows of the well-formed detail records.

    ``keep`` names input columns carried in front of the ten staging
    columns. With ``on_malformed="fail"`` the first rejected line fails the
    action that evaluates the result, even a ``count()``; the message names
    the reason but never the line, which holds personal data.
    """
    if on_malformed not in ("skip", "fail"):
        raise ValueError("on_malformed must be 'skip' or 'fail'")
    df = classify_lines(lines, mode)
    o = F.col("outcome")
    if on_malformed == "fail":
        keep_row = F.when(
            is_rejected(o), F.raise_error(F.concat(F.lit("malformed feed line: "), o))
        ).otherwise(o == OK)
    else:
        keep_row = o == OK
    return df.filter(keep_row).select(*keep, *STAGING_COLUMNS)


def feed_rejects(lines: DataFrame, mode: str = COMPAT, keep: tuple[str, ...] = ("line_id", "value")) -> DataFrame:
    """Rejected lines with ``reject_reason``; the line text is kept unchanged."""
    df = classify_lines(lines, mode)
    return df.filter(is_rejected(F.col("outcome"))).select(*keep, F.col("outcome").alias("reject_reason"))


def line_outcomes(lines: DataFrame, mode: str = COMPAT, keep: tuple[str, ...] = ("line_id", "feed_file", "line_no")) -> DataFrame:
    """One row per line with its ``outcome``: ok, skip or a reject reason."""
    return classify_lines(lines, mode).select(*keep, "outcome")


def tagged_lines(lines: DataFrame, tag: str) -> DataFrame:
    """Lines whose field 1, after whitespace removal, is exactly ``tag``."""
    return with_fields(lines).filter(record_tag() == tag)


def detail_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "value")) -> DataFrame:
    """Lines tagged exactly ``D``, malformed detail lines included."""
    return tagged_lines(lines, DETAIL_TAG).select(*keep)


def line_content(value: Column) -> Column:
    """The text the parser sees: whitespace deleted, trailing pipes removed."""
    return without_trailing_pipes(strip_whitespace(value))


def detail_contents(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "feed_file")) -> DataFrame:
    """Detail lines with ``content``: lines differing only in whitespace or
    trailing pipes share a content."""
    details = with_fields(lines, keep_stripped=True).filter(record_tag() == DETAIL_TAG)
    return details.select(*keep, without_trailing_pipes(F.col("_stripped")).alias("content"))


def field_rows(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per positional field: ``pos`` (0-based) and ``field``."""
    return with_fields(lines).select(
        *keep, F.posexplode(F.col(_FIELDS)).alias("pos", "field")
    ).withColumn("pos", F.col("pos").cast("int"))
