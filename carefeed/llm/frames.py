"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.sources.tables import fresh_location


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pack(df: DataFrame, outputs: tuple[str, ...], **working: Column) -> DataFrame:
    """``df`` as one struct column ``row`` beside ``working`` columns, so the two cannot clash.

    Columns named like one of ``outputs`` are left out: the operator's result replaces them.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in outputs]
    return df.select(F.struct(*kept).alias("row"), *[c.alias(name) for name, c in working.items()])


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts lineage in a way that survives lost executors, and gives the planner the table's true size.
    """
    path = fresh_location(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """A reproducible number in (0, 1) from the values of ``columns``."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
