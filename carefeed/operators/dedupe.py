"""Copies, current records and reconciliation of staging and country rows.

Everything here is an aggregate, never a window: a group key may hold a
third of all rows (the walk-in placeholder id), and aggregates combine
map-side where a window would pull the whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefeed.operators.multiset import join_null_safe
from carefeed.schema import COUNTRY_COLUMNS, STAGING_COLUMNS

# Larger than any day number a date can have, so a NULL date sorts last.
_NO_DATE = 10**9


def with_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct record (NULL equal to NULL) and ``copies``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def _latest_first(c: Column) -> Column:
    """Ascending sort key putting the latest date first and NULL last."""
    return F.when(c.isNull(), F.lit(_NO_DATE)).otherwise(-F.unix_date(c))


def pick_current(df: DataFrame, key: Sequence[str], columns: Sequence[str], count_name: str | None = None) -> DataFrame:
    """One row per ``key``: the latest ``last_consulted_date`` (NULL lowest),
    then the latest ``open_date``, then the smallest remaining columns in
    order, NULL first and false before true.

    A ``min`` over an ordering struct, so the choice is one map-side
    combined aggregate. ``count_name`` adds the number of rows per key.
    """
    rest = [c for c in columns if c not in key and c not in ("last_consulted_date", "open_date")]
    order = F.struct(
        _latest_first(F.col("last_consulted_date")).alias("_k1"),
        _latest_first(F.col("open_date")).alias("_k2"),
        *[F.col(c) for c in rest],
        *[F.col(c) for c in columns if c not in rest],
    )
    aggs = [F.min(order).alias("_best")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    picked = df.groupBy(*key).agg(*aggs)
    out = [F.col(c) if c in key else F.col("_best")[c].alias(c) for c in columns]
    if count_name:
        out.append(F.col(count_name))
    return picked.select(*out)


def latest_per_customer(staging: DataFrame) -> DataFrame:
    """The current staging record of each customer id and its record count."""
    return pick_current(staging, ["customer_id"], STAGING_COLUMNS, count_name="records")


def merge_country_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``target`` keyed by (target_table, customer_id).

    Every target row with a source key is replaced by that key's chosen
    source row; a new key is inserted once; other target rows stay as
    stored, copies included.
    """
    key = ["target_table", "customer_id"]
    columns = ["target_table", *COUNTRY_COLUMNS]
    chosen = pick_current(source, key, columns)
    kept = join_null_safe(target.select(*columns), chosen.select(*key).withColumn("_hit", F.lit(True)), key, "left")
    kept = kept.filter(F.col("_hit").isNull()).drop("_hit")
    return kept.select(*columns).unionByName(chosen.select(*columns))


def reconcile(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys whose row counts differ between the two sides (NULL equal to NULL)."""
    lc = left.groupBy(*key).agg(F.count(F.lit(1)).alias("staging_copies"))
    rc = right.groupBy(*key).agg(F.count(F.lit(1)).alias("table_copies"))
    both = join_null_safe(lc, rc, list(key), "full")
    both = both.select(
        *key,
        F.coalesce(F.col("staging_copies"), F.lit(0)).cast("long").alias("staging_copies"),
        F.coalesce(F.col("table_copies"), F.lit(0)).cast("long").alias("table_copies"),
    )
    return both.filter(F.col("staging_copies") != F.col("table_copies"))
