"""Maintenance of stored tables in place: upsert, refresh of derived values, repair of dates.

The tables are those of Spark's catalog. Each job reads a table and replaces its rows;
``location`` is a new folder for them. A job that fails leaves the tables as they were.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.operators import dedupe, ingest, persons, records, repair
from carefeed.operators.multiset import join_null_safe
from carefeed.plans.jobs import resolve_as_of
from carefeed.schema import COMPAT, CORRECTED, COUNTRY_COLUMNS, DEFAULT_ROUTES
from carefeed.sources import catalog


def upsert_countries(
    spark: SparkSession,
    staging: DataFrame,
    tables: Mapping[str, str],
    location: str,
    as_of=None,
    mode: str = COMPAT,
    routes: Mapping[str, str] = DEFAULT_ROUTES,
) -> None:
    """Replace every stored row whose (table, customer id) the fresh staging
    rows carry by that key's chosen fresh row; insert new keys once; keep
    the rest as stored."""
    fresh = records.country_rows(staging, resolve_as_of(as_of), mode, routes)
    merged = dedupe.merge_country_rows(catalog.read_country_tables(spark, tables), fresh)
    catalog.replace_country_tables(merged, tables, location)


def refresh_countries(spark: SparkSession, tables: Mapping[str, str], location: str, as_of=None) -> None:
    """Recompute age and days since consultation of all stored rows at ``as_of``."""
    stored = catalog.read_country_tables(spark, tables).select("target_table", *records.STAGING_COLUMNS)
    refreshed = records.enrich(stored, resolve_as_of(as_of), COMPAT)
    catalog.replace_country_tables(refreshed.select("target_table", *COUNTRY_COLUMNS), tables, location)


def repair_consultation_dates(spark: SparkSession, staging: str, lines: DataFrame, location: str) -> DataFrame:
    """Put the real consultation dates of the feed back into the staging table; returns its rows with their ``status``.

    The status is stored beside the rows. A second run finds nothing left to change.
    """
    rows = repair.with_real_consultations(spark.table(staging), lines)
    catalog.replace_rows(staging, rows, location)
    return spark.read.schema(rows.schema).parquet(location)


def purge_expired(
    spark: SparkSession, staging: str, tables: Mapping[str, str], lines: DataFrame, location: str, as_of=None, years: int = 10
) -> DataFrame:
    """Delete persons without contact for ``years`` from staging and the country tables; returns the receipt.

    The feed's records count as contacts too, since staging may lack the real consultation dates. The receipt has a row
    for each ``customer_id`` that lost rows, with the ``last_contact`` of the persons deleted and the rows deleted. It
    is written before any row goes. The deleted rows remain in the tables' earlier folders until these are removed.
    """
    parts = {"staging": spark.table(staging), "country": catalog.read_country_tables(spark, tables)}
    seen = [parts["staging"], parts["country"], ingest.parse_lines(lines, CORRECTED, keep=())]
    dated = [p.select("customer_id", "customer_name", "dob", "open_date", "last_consulted_date") for p in seen]
    expired = persons.expired_persons(dated[0].unionByName(dated[1]).unionByName(dated[2]), resolve_as_of(as_of), years)
    expired.write.parquet(f"{location}/expired")
    expired = spark.read.schema(expired.schema).parquet(f"{location}/expired")
    marked = {name: join_null_safe(persons.with_person(rows), expired, list(persons.PERSON), "left") for name, rows in parts.items()}
    gone = F.col("last_contact").isNotNull()
    deleted = [rows.filter(gone).select("customer_id", "last_contact", F.lit(name).alias("of")) for name, rows in marked.items()]
    counts = [F.count_if(F.col("of") == name).alias(f"{name}_rows") for name in parts]
    receipt = deleted[0].unionByName(deleted[1]).groupBy("customer_id").agg(F.max("last_contact").alias("last_contact"), *counts)
    receipt.write.parquet(f"{location}/receipt")
    catalog.replace_rows(staging, marked["staging"].filter(~gone).select(*records.STAGING_COLUMNS), f"{location}/staging")
    kept = marked["country"].filter(~gone).select("target_table", *COUNTRY_COLUMNS)
    catalog.replace_country_tables(kept, tables, f"{location}/countries")
    return spark.read.schema(receipt.schema).parquet(f"{location}/receipt")
