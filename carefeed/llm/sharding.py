"""Reproducible shuffle into shards: a keyed permutation of global row numbers.

Every row gets a global number 0..n-1 that depends on the rows alone, not on
files or partitions. A Feistel network over the number's two digits (base
``a`` and ``b``, with ``a * b`` barely above n) permutes ``[0, a * b)``; numbers
that land at n or beyond walk on along their cycle until they fall below n. The
permuted position gives shard and slot by division, so both can be computed for
any row number without looking at other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carefeed.llm.frames import pack

#: Rows are numbered within 2**12 hash ranges, then by the sizes of the ranges before.
RANGE_BITS = 12
FEISTEL_ROUNDS = 4
#: A number leaves [0, n) with a chance below 1/sqrt(n) a step, so longer walks do not occur.
LONGEST_WALK = 32


def numbered(packed: DataFrame) -> DataFrame:
    """``row``, its global ``number`` from 0 and the ``total`` of rows.

    Rows are ordered by hash and, on equal hashes, by content; equal rows are
    interchangeable. One hash range is sorted per window, and the 4,096 range
    sizes are the only thing summed in one place.
    """
    digest = F.xxhash64("row")
    ranged = packed.select("row", digest.alias("digest"), F.shiftrightunsigned(digest, 64 - RANGE_BITS).alias("range"))
    everything = Window.partitionBy(F.lit(0))
    before = everything.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("rows"))
    sizes = sizes.select(
        "range",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
        F.sum("rows").over(everything).alias("total"),
    )
    place = F.row_number().over(Window.partitionBy("range").orderBy("digest", "row")) - 1
    return (
        ranged.withColumn("place", place)
        .join(F.broadcast(sizes), "range")
        .select("row", (F.col("before") + F.col("place")).alias("number"), "total")
    )


def permuted(number: Column, total: Column, seed: int = 0) -> Column:
    """Where the keyed permutation of [0, total) takes ``number``."""
    a = F.ceil(F.sqrt(total.cast("double")))
    b = F.ceil(total / a)

    def scramble(value: Column) -> Column:
        def one_round(digits: Column, i: Column) -> Column:
            high = F.pmod(digits["high"] + F.pmod(F.xxhash64(F.lit(seed), i, digits["low"]), a), a)
            low = F.pmod(digits["low"] + F.pmod(F.xxhash64(F.lit(seed), -i, high), b), b)
            return F.struct(high.alias("high"), low.alias("low"))

        start = F.struct(F.floor(value / b).alias("high"), F.pmod(value, b).alias("low"))
        rounds = F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS))
        return F.aggregate(rounds, start, one_round, lambda digits: digits["high"] * b + digits["low"])

    steps = F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(a * b - total, F.lit(LONGEST_WALK))).cast("int"))
    return F.aggregate(steps, scramble(number), lambda at, _: F.when(at < total, at).otherwise(scramble(at)))


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` in shuffled order, as ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0).

    Shard sizes differ by one row at most. The same rows and seed give the same
    result whatever their files or partitions. Nulls are ordinary values, repeated
    rows get slots of their own, an empty table stays empty, and input columns
    named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    position = permuted(F.col("number"), F.col("total"), seed)
    placed = numbered(pack(rows, ("shard", "slot"))).withColumn("position", position)
    return placed.select(
        "row.*",
        F.pmod("position", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("position") / shards).alias("slot"),
    )
