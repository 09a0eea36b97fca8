"""Headline reports over the rows of the country tables.

Distinct-customer counts are computed by first collapsing rows to one per
(group, customer) and then counting, so a customer with millions of rows
costs one row in the second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carefeed.functions import elapsed_days


def top_with_ties(df: DataFrame, group: Sequence[str], score: str, k: int) -> DataFrame:
    """Rows of ``df`` whose ``rank`` (1 + rows with a strictly higher score in
    their group) is at most ``k``; ties at the boundary are all kept.

    Ranks are computed on the distinct scores of each group, at most ``k``
    of which can rank within the top ``k``; that short list is joined back.
    """
    hist = df.groupBy(*group, score).agg(F.count(F.lit(1)).alias("_ties"))
    w = Window.partitionBy(*group).orderBy(F.col(score).desc())
    if not group:
        # Global ranking: take the k best distinct scores with a distributed
        # top-k before ranking them in one small window.
        hist = hist.orderBy(F.col(score).desc()).limit(k)
        w = Window.orderBy(F.col(score).desc())
    ranked = hist.withColumn(
        "rank",
        (F.coalesce(F.sum("_ties").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1).cast("int"),
    ).filter(F.col("rank") <= k)
    return df.join(F.broadcast(ranked.select(*group, score, "rank")), [*group, score], "inner")


def _per_customer(rows: DataFrame, group: Sequence[str], **extra: Column) -> DataFrame:
    return rows.groupBy(*group, "customer_id").agg(F.count(F.lit(1)).alias("_rows"), *[v.alias(k) for k, v in extra.items()])


def customer_counts(rows: DataFrame) -> DataFrame:
    """Per table: rows, distinct customers, active rows and active customers."""
    per = _per_customer(rows, ["target_table"], _active_rows=F.count_if(F.col("is_active")))
    return per.groupBy("target_table").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("_active_rows").cast("long").alias("active_rows"),
        F.count_if(F.col("_active_rows") > 0).alias("active_customers"),
    )


def age_band(age: Column) -> Column:
    lo = (F.floor(age / 10) * 10).cast("int")
    return (
        F.when(age < 0, F.lit("negative"))
        .when(age >= 100, F.lit("100+"))
        .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string")))
    )


def grouped_counts(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: rows and distinct customers."""
    per = _per_customer(rows, group)
    return per.groupBy(*group).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("customers"),
    )


def age_bands(rows: DataFrame) -> DataFrame:
    banded = rows.withColumn("age_band", age_band(F.col("age")))
    return grouped_counts(banded, ["target_table", "age_band"])


def doctor_workload(rows: DataFrame) -> DataFrame:
    c = grouped_counts(rows, ["target_table", "doctor_name"])
    return c.select("target_table", "doctor_name", "customers", "rows")


def top_doctors(rows: DataFrame, k: int = 10) -> DataFrame:
    load = doctor_workload(rows).filter(F.col("doctor_name").isNotNull() & (F.col("doctor_name") != ""))
    return top_with_ties(load, ["target_table"], "customers", k).select(
        "target_table", "doctor_name", "customers", "rank"
    )


def vaccination_coverage(rows: DataFrame) -> DataFrame:
    """Per table and upper-cased vaccine: customers and their share of the table."""
    vaccine = F.upper(F.nullif(F.col("vaccination_id"), F.lit("")))
    per = rows.select("target_table", "customer_id", vaccine.alias("vaccine")).distinct()
    by_vaccine = per.groupBy("target_table", "vaccine").agg(F.count(F.lit(1)).alias("customers"))
    totals = rows.select("target_table", "customer_id").distinct().groupBy("target_table").agg(
        F.count(F.lit(1)).alias("_total")
    )
    return by_vaccine.join(totals, "target_table").select(
        "target_table", "vaccine", "customers", (F.col("customers") / F.col("_total")).alias("share")
    )


def recency_bucket(days: Column, d: Column) -> Column:
    return (
        F.when(d.isNull(), F.lit("never"))
        .when(days < 0, F.lit("future"))
        .when(days <= 30, F.lit("0-30"))
        .when(days <= 90, F.lit("31-90"))
        .when(days <= 365, F.lit("91-365"))
        .otherwise(F.lit("366+"))
    )


def recency_buckets(rows: DataFrame, as_of=None) -> DataFrame:
    d = F.col("last_consulted_date")
    bucketed = rows.withColumn("bucket", recency_bucket(elapsed_days(d, as_of), d))
    return grouped_counts(bucketed, ["target_table", "bucket"])


def state_summary(rows: DataFrame) -> DataFrame:
    per = _per_customer(
        rows,
        ["target_table", "state"],
        _active=F.count_if(F.col("is_active")),
        _age_sum=F.sum(F.col("age").cast("long")),
    )
    out = per.groupBy("target_table", "state").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("_active").cast("long").alias("active_rows"),
        (F.sum("_age_sum") / F.sum("_rows")).alias("avg_age"),
    )
    return out


def open_year_cohorts(rows: DataFrame) -> DataFrame:
    return grouped_counts(rows.withColumn("open_year", F.year("open_date")), ["target_table", "open_year"])


def age_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per table: exact row count and approximate median and 90th percentile age.

    ``percentile_approx`` keeps a bounded sketch per group; with accuracy
    10,000 the rank error is at most rows / 10,000.
    """
    q = F.percentile_approx(F.col("age"), [0.5, 0.9], accuracy)
    return rows.groupBy("target_table").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "target_table", "rows", F.col("_q")[0].cast("int").alias("p50_age"), F.col("_q")[1].cast("int").alias("p90_age")
    )
