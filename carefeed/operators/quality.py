"""Data-quality views of the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefeed.functions import age_years, as_of_date, country_key, route_for
from carefeed.schema import DEFAULT_ROUTES, STAGING_COLUMNS, STRING_COLUMNS


def quality_profile(staging: DataFrame) -> DataFrame:
    """Per staging column: rows, nulls, empty strings and distinct values.

    The table is unpivoted to (column, value) pairs and counted per pair,
    so every column's distinct count comes out of one shuffle instead of
    one distinct aggregate per column. Values are compared as stored; the
    text form of a date or flag is one-to-one with its value. An empty table
    has a row of zeros for each column.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in STAGING_COLUMNS
        ]
    )
    cells = staging.select(F.inline(pairs))
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    names = F.explode(F.array(*map(F.lit, STAGING_COLUMNS)))
    every_column = staging.sparkSession.range(1).select(names.alias("column_name"), F.lit(None).alias("value"), F.lit(0).alias("_n"))
    per_value = per_value.union(every_column)
    empty = F.col("column_name").isin(*STRING_COLUMNS) & (F.col("value") == "")
    profile = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(empty, F.col("_n"))), F.lit(0)).alias("empties"),
        F.count("value").alias("distinct_values"),
    )
    return profile.select(
        "column_name",
        F.col("rows").cast("long"),
        F.col("nulls").cast("long"),
        F.col("empties").cast("long"),
        F.col("distinct_values").cast("long"),
    )


def date_anomalies(staging: DataFrame, as_of=None) -> DataFrame:
    """Staging records whose dates are impossible or suspicious.

    Each anomaly is tested on its own and skipped when a date it needs is
    NULL; the rows are counted per (id, dates, anomaly).
    """
    a = as_of_date(as_of)
    o, l, b = F.col("open_date"), F.col("last_consulted_date"), F.col("dob")
    tests = [
        ("dob_in_future", b > a),
        ("open_in_future", o > a),
        ("consult_in_future", l > a),
        ("dob_after_open", b > o),
        ("consult_before_open", l < o),
        ("age_over_120", age_years(b, a) > 120),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in tests])
    keys = ["customer_id", "open_date", "last_consulted_date", "dob"]
    found = staging.select(*keys, F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("anomaly"))
    return found.groupBy(*keys, "anomaly").agg(F.count(F.lit(1)).alias("rows"))


def unrouted_countries(staging: DataFrame, routes=DEFAULT_ROUTES) -> DataFrame:
    """Stored country values that reach no country table, with rows and customers."""
    unrouted = staging.filter(route_for(F.col("country"), dict(routes)).isNull())
    per_id = unrouted.groupBy("country", "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    per_country = per_id.groupBy("country").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count("customer_id").alias("customers"),
    )
    return per_country.select("country", country_key(F.col("country")).alias("country_key"), "rows", "customers")


def customer_id_conflicts(staging: DataFrame) -> DataFrame:
    """Customer ids carrying more than one (lower-cased name, birth date) pair."""
    per_variant = staging.groupBy(
        "customer_id", F.lower(F.col("customer_name")).alias("_name"), "dob"
    ).agg(F.count(F.lit(1)).alias("_n"))
    known = F.col("_name").isNotNull() & F.col("dob").isNotNull()
    per_id = per_variant.groupBy("customer_id").agg(
        F.count_if(known).alias("variants"),
        F.sum("_n").cast("long").alias("rows"),
    )
    return per_id.filter(F.col("variants") >= 2)
