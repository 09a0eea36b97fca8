"""Multiset helpers: collapse identical rows to a count and expand them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies generated per row in one step. A record repeated a billion times
# becomes a quarter million blocks first, so no single array is large.
_BLOCK = 4096


def expand_copies(df: DataFrame, count_col: str, block: int = _BLOCK) -> DataFrame:
    """One output row per copy of each row, ``count_col`` times; drops the column.

    Expansion runs in two bounded steps (blocks, then copies in a block),
    and the blocks are spread over tasks before the copies are made, so a
    hot record does not land all its copies in one task.
    """
    n = F.col(count_col).cast("long")
    blocks = df.filter(n > 0).withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / block).cast("long")))
    )
    size = F.least(F.lit(block).cast("long"), n - F.col("_block") * block).cast("int")
    # Rebalance: a round-robin shuffle that adaptive execution sizes, merging
    # small partitions and splitting large ones.
    blocks = blocks.withColumn("_size", size).hint("rebalance")
    copies = blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_size"))))
    return copies.drop("_block", "_size", "_copy", count_col)


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str] | tuple[str, ...], how: str = "inner") -> DataFrame:
    """Join on ``on`` with NULL equal to NULL; the key columns appear once.

    Spark plans null-safe equality as an ordinary equi-join key, so this is
    still a hash or sort-merge join.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        keys = [F.coalesce(left[c], r[f"_r_{c}"]).alias(c) if how != "right" and how != "right_outer" else r[f"_r_{c}"].alias(c) for c in on]
        rest = [c for c in joined.columns if c not in on and not c.startswith("_r_")]
        return joined.select(*keys, *rest)
    return joined.drop(*[f"_r_{c}" for c in on])
