"""Declared constraints of the target tables, checked before a load.

A relational target refuses rows that break its constraints; Spark's JDBC
writer would fail a whole partition on one refused row. Checking up front
turns each refusal into a reject row with a reason, and lets every other
row load.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefeed.operators.multiset import expand_copies, join_null_safe
from carefeed.schema import COUNTRY_COLUMNS, STAGING_COLUMNS, STRING_COLUMNS

NOT_NULL = "not_null"
TOO_LONG = "too_long"
DUPLICATE_KEY = "duplicate_key"


@dataclass(frozen=True)
class ColumnRule:
    target_table: str
    column_name: str
    not_null: bool
    max_length: int | None
    in_unique_key: bool


def collect_rules(column_rules: DataFrame) -> list[ColumnRule]:
    """The rule table as a list; it has one row per column of each target.

    Repeated rows for the same table and column are copies and collapse.
    """
    rows = column_rules.distinct().collect()
    seen = {}
    for r in rows:
        rule = ColumnRule(r["target_table"], r["column_name"], bool(r["not_null"]), r["max_length"], bool(r["in_unique_key"]))
        seen.setdefault((rule.target_table, rule.column_name), rule)
    return sorted(seen.values(), key=lambda r: (r.target_table, r.column_name))


def _not_null_check(rules: Sequence[ColumnRule], column: str, table: Column | None) -> Column | None:
    tables = sorted({r.target_table for r in rules if r.column_name == column and r.not_null})
    if not tables:
        return None
    cond = F.col(column).isNull()
    return cond if table is None else cond & table.isin(*tables)


def _length_check(rules: Sequence[ColumnRule], column: str, table: Column | None) -> Column | None:
    if column not in STRING_COLUMNS:
        return None
    limits = {r.target_table: r.max_length for r in rules if r.column_name == column and r.max_length is not None}
    if not limits:
        return None
    if table is None:
        (limit,) = set(limits.values())
        return F.length(F.col(column)) > limit
    pairs = [F.lit(x) for kv in sorted(limits.items()) for x in kv]
    return F.length(F.col(column)) > F.try_element_at(F.create_map(*pairs), table)


def staging_violation(rules: Iterable[ColumnRule], staging_table: str) -> Column:
    """First broken rule of a staging row as ``<kind>:<column>``, else NULL.

    Columns in staging order; for one column not-null comes before length.
    Lengths count characters (code points); an empty string is neither NULL
    nor too long.
    """
    rules = [r for r in rules if r.target_table == staging_table]
    chain = None
    for column in STAGING_COLUMNS:
        for kind, check in ((NOT_NULL, _not_null_check(rules, column, None)), (TOO_LONG, _length_check(rules, column, None))):
            if check is None:
                continue
            label = F.lit(f"{kind}:{column}")
            chain = F.when(check, label) if chain is None else chain.when(check, label)
    return F.lit(None).cast("string") if chain is None else chain


def row_violation(rules: Iterable[ColumnRule], columns: Sequence[str] = COUNTRY_COLUMNS) -> Column:
    """First broken rule kind of a routed row, by its ``target_table``.

    Not-null on any column first, then length on any column.
    """
    rules = list(rules)
    table = F.col("target_table")
    checks = [(NOT_NULL, _not_null_check(rules, c, table)) for c in columns]
    checks += [(TOO_LONG, _length_check(rules, c, table)) for c in columns]
    chain = None
    for kind, check in checks:
        if check is None:
            continue
        chain = F.when(check, F.lit(kind)) if chain is None else chain.when(check, F.lit(kind))
    return F.lit(None).cast("string") if chain is None else chain


def unique_key(rules: Iterable[ColumnRule], tables: Iterable[str]) -> tuple[str, ...]:
    """The unique-key columns shared by ``tables`` (empty when none is declared)."""
    keys = {
        t: tuple(c for c in COUNTRY_COLUMNS if any(r.target_table == t and r.column_name == c and r.in_unique_key for r in rules))
        for t in tables
    }
    distinct = set(keys.values())
    if len(distinct) > 1:
        raise ValueError(f"target tables declare different unique keys: {keys}")
    return distinct.pop() if distinct else ()


def split_rejects(
    rows: DataFrame,
    rules: Sequence[ColumnRule],
    existing: DataFrame | None = None,
    columns: Sequence[str] = COUNTRY_COLUMNS,
) -> DataFrame:
    """Routed rows with ``reject_reason``: NULL when the row would load.

    Reasons, first match wins: ``not_null``, ``too_long``, then
    ``duplicate_key`` when the row's unique key is already in ``existing``
    or another new row with that key comes first in ascending order of the
    data columns (NULLs first). Identical rows are told apart by count, not
    position, so the result is deterministic.

    No window is used: rows collapse to distinct records with a copy count,
    the first record per key is a ``min`` aggregate (combined map-side, so a
    key holding a third of all rows is no hotter than any other), and the
    refused copies are expanded back to one row each in bounded blocks.
    """
    tables = sorted({r.target_table for r in rules})
    key = unique_key(rules, tables)
    checked = rows.withColumn("reject_reason", row_violation(rules, columns))
    refused = checked.filter(F.col("reject_reason").isNotNull())
    passing = checked.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    if not key:
        return refused.unionByName(passing.withColumn("reject_reason", F.lit(None).cast("string")))

    keycols = ["target_table", *key]
    records = passing.groupBy("target_table", *columns).agg(F.count(F.lit(1)).alias("_copies"))
    if existing is not None:
        present = existing.select(*keycols).distinct().withColumn("_present", F.lit(True))
        records = join_null_safe(records, present, keycols, "left")
    else:
        records = records.withColumn("_present", F.lit(None).cast("boolean"))
    data = F.struct(*[F.col(c) for c in columns])
    first = records.groupBy(*keycols).agg(F.min(data).alias("_first"))
    records = join_null_safe(records, first, keycols, "inner")
    accepted = F.when(F.col("_present").isNull() & data.eqNullSafe(F.col("_first")), F.lit(1)).otherwise(F.lit(0))
    records = records.withColumn("_accepted", accepted).drop("_present", "_first")
    loaded = records.filter(F.col("_accepted") == 1).select(
        "target_table", *columns, F.lit(None).cast("string").alias("reject_reason")
    )
    duplicates = expand_copies(
        records.withColumn("_rejected", F.col("_copies") - F.col("_accepted")).select(
            "target_table", *columns, "_rejected"
        ),
        "_rejected",
    ).withColumn("reject_reason", F.lit(DUPLICATE_KEY))
    return refused.select("target_table", *columns, "reject_reason").unionByName(loaded).unionByName(duplicates)
