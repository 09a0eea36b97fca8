"""Loads that put right what files and earlier loads got wrong.

Resent files replace the ones they correct, columns are read in the order that a file declares, and
staging gets back the consultation dates that earlier loads overwrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carefeed.operators import headers
from carefeed.plans import jobs, loads, merge
from carefeed.plans._sql import STAGING_COLS, duck_age, duck_classified, duck_elapsed_days, duck_route, duck_split
from carefeed.plans.delivery import TRAILER_COUNT_CHECK_SQL
from carefeed.schema import COUNTRY_COLUMNS, HEADER_LABELS, STAGING_COLUMNS, STAGING_SCHEMA, struct_of
from carefeed.sources import catalog
from carefeed.sources.storage import parquet_table, read_parquet
from carefeed.sources.tables import TableSet, fresh_location


def load_current_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the feed so that a resent file replaces the one it corrects; returns the staged rows."""
    t = TableSet(spark, tables_dir)
    root = fresh_location(spark, "load_current_files")
    staging, quarantine, replaced = (parquet_table(f"{root}/{n}") for n in ("staging", "quarantine", "replaced"))
    jobs.load_current_files(t.feed_lines, t.feed_files, f"{root}/log", staging, quarantine, replaced)
    return read_parquet(spark, struct_of("line_id", "feed_file", *STAGING_COLUMNS), [staging.path])


def header_led_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage each file by the column order of its own header; returns the staged rows."""
    root = fresh_location(spark, "header_led_load")
    staging, quarantine = parquet_table(f"{root}/staging"), parquet_table(f"{root}/quarantine")
    classified = headers.classify_by_header(TableSet(spark, tables_dir).feed_lines)
    jobs.load_with_log(classified, f"{root}/log", staging, quarantine, keep=("line_id",))
    return read_parquet(spark, struct_of("line_id", *STAGING_COLUMNS), [staging.path])


def repair_consultation_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put the real consultation dates back into staging; returns its rows, each with what was done."""
    t = TableSet(spark, tables_dir)
    name = f"customer_staging_ab_{uuid.uuid4().hex}"
    catalog.create_table(spark, name, t.path("staging_records"), STAGING_SCHEMA)
    repaired = merge.repair_consultation_dates(spark, name, t.feed_lines, fresh_location(spark, "repair_consultation_dates"))
    spark.sql(f"DROP TABLE {name}")
    return repaired


def clean_country_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered files to country tables without copies; returns the tables' rows with their lines."""
    t = TableSet(spark, tables_dir)
    root = fresh_location(spark, "clean_country_load")
    tables = loads.country_tables_of(t.country_records, f"{root}/before")
    staging, quarantine, held_back = (parquet_table(f"{root}/{n}") for n in ("staging", "quarantine", "held_back"))
    jobs.load_clean(
        t.feed_lines, t.feed_files, tables, f"{root}/after", f"{root}/log", staging, quarantine, held_back, loads.REPORT_AS_OF
    )
    loads.last_read(spark, tables)
    columns = ("line_id", "target_table", *COUNTRY_COLUMNS)
    return read_parquet(spark, struct_of(*columns), [f"{root}/after"]).select(*columns)


def retention_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete customers without contact for ten years; returns the receipt."""
    t = TableSet(spark, tables_dir)
    root = fresh_location(spark, "retention_purge")
    tables = loads.country_tables_of(t.country_records, f"{root}/before")
    name = f"customer_staging_ab_{uuid.uuid4().hex}"
    catalog.create_table(spark, name, t.path("staging_records"), STAGING_SCHEMA)
    receipt = merge.purge_expired(spark, name, tables, t.feed_lines, f"{root}/after", loads.REPORT_AS_OF)
    loads.last_read(spark, tables)
    spark.sql(f"DROP TABLE {name}")
    return receipt


_DELIVERIES = """
linked AS (
  SELECT feed_file AS s, resend_of AS d FROM feed_files WHERE resend_of IS NOT NULL
  UNION SELECT resend_of, feed_file FROM feed_files WHERE resend_of IS NOT NULL
),
reached(s, d) AS (
  SELECT feed_file, feed_file FROM feed_files
  UNION SELECT r.s, l.d FROM reached r JOIN linked l ON l.s = r.d
),
deliveries AS (SELECT s AS feed_file, min(d) AS delivery FROM reached GROUP BY s)"""

LOAD_CURRENT_FILES_SQL = f"""
WITH RECURSIVE {_DELIVERIES},
ranked AS (
  SELECT feed_file, row_number() OVER (PARTITION BY delivery ORDER BY received_at DESC, feed_file DESC) AS rn
  FROM feed_files JOIN deliveries USING (feed_file)
)
SELECT line_id, feed_file, {STAGING_COLS} FROM ({duck_classified('compat')}) x
WHERE outcome = 'ok' AND feed_file IN (SELECT feed_file FROM ranked WHERE rn = 1)
"""

# Lines are put into the standard order as text; the last field keeps an empty one before it from vanishing.
HEADER_LED_LOAD_SQL = f"""
WITH split AS ({duck_split('feed_lines')}),
headers AS (
  SELECT feed_file, arg_min(fields[3:], (line_no, line_id)) AS labels FROM split WHERE fields[2] = 'H' GROUP BY feed_file
),
usable AS (
  SELECT feed_file, {', '.join(f"list_position(labels, '{x}') + 2 AS p{i}" for i, x in enumerate(HEADER_LABELS))}
  FROM headers WHERE {' AND '.join(f"len(list_filter(labels, lambda x: x = '{x}')) = 1" for x in HEADER_LABELS)}
),
ordered AS (
  SELECT line_id, CASE WHEN p0 IS NULL OR len(fields) < 2 THEN value
      WHEN len(fields) < greatest({', '.join(f'p{i}' for i in range(10))}) THEN '|' || fields[2] || '|x'
      ELSE '|' || fields[2] || '|' || {" || '|' || ".join(f'fields[p{i}]' for i in range(10))} || '|x' END AS value
  FROM split LEFT JOIN usable USING (feed_file)
)
SELECT line_id, {STAGING_COLS} FROM ({duck_classified('compat', 'ordered')}) x WHERE outcome = 'ok'
"""

_SAME = [c for c in STAGING_COLUMNS if c != "last_consulted_date"]

REPAIR_CONSULTATION_DATES_SQL = f"""
WITH sent AS (
  SELECT {', '.join(_SAME)}, max(last_consulted_date) AS real_date
  FROM ({duck_classified('corrected')}) x WHERE outcome = 'ok' AND last_consulted_date IS NOT NULL GROUP BY {', '.join(_SAME)}
)
SELECT {', '.join('coalesce(r.real_date, s.last_consulted_date) AS last_consulted_date' if c not in _SAME else f's.{c}' for c in STAGING_COLUMNS)},
       CASE WHEN s.last_consulted_date IS DISTINCT FROM s.open_date OR s.open_date IS NULL THEN 'kept'
            WHEN r.real_date IS NULL THEN 'no_source' ELSE 'repaired' END AS status
FROM staging_records s LEFT JOIN sent r
  ON s.last_consulted_date = s.open_date AND {' AND '.join(f's.{c} = r.{c}' for c in _SAME)}
"""

_PERSON = """customer_id, CASE WHEN customer_id IN ('', '000000000') THEN (customer_name, dob) END"""

CLEAN_COUNTRY_LOAD_SQL = f"""
WITH RECURSIVE {_DELIVERIES},
sound AS (
  SELECT f.* FROM feed_files f JOIN ({TRAILER_COUNT_CHECK_SQL}) t USING (feed_file) WHERE t.status <> 'mismatch'
),
ranked AS (
  SELECT feed_file, received_at, row_number() OVER (PARTITION BY delivery ORDER BY received_at DESC, feed_file DESC) AS rn
  FROM sound JOIN deliveries USING (feed_file)
),
lasts AS (
  SELECT *, row_number() OVER (PARTITION BY {_PERSON} ORDER BY received_at DESC, feed_file DESC, line_no DESC, line_id DESC) AS place
  FROM ({duck_classified('corrected')}) x JOIN (SELECT feed_file, received_at FROM ranked WHERE rn = 1) r USING (feed_file)
  WHERE outcome = 'ok'
)
SELECT line_id, {duck_route('country')} AS target_table, {STAGING_COLS}, {duck_age('dob')} AS age,
       {duck_elapsed_days('last_consulted_date')} AS days_since_last_consulted
FROM lasts WHERE place = 1 AND {duck_route('country')} IS NOT NULL
"""

RETENTION_PURGE_SQL = f"""
WITH held AS (
  SELECT 's' AS part, customer_id, customer_name, dob, open_date, last_consulted_date FROM staging_records
  UNION ALL SELECT 'c', customer_id, customer_name, dob, open_date, last_consulted_date FROM country_records
  UNION ALL SELECT 'f', customer_id, customer_name, dob, open_date, last_consulted_date
  FROM ({duck_classified('corrected')}) x WHERE outcome = 'ok'
),
dated AS (
  SELECT part, customer_id, max(greatest(
           CASE WHEN open_date <= DATE '2024-03-15' THEN open_date END,
           CASE WHEN last_consulted_date <= DATE '2024-03-15' THEN last_consulted_date END)) OVER (PARTITION BY {_PERSON}) AS latest
  FROM held
)
SELECT customer_id, max(latest) AS last_contact, count(*) FILTER (WHERE part = 's') AS staging_rows,
       count(*) FILTER (WHERE part = 'c') AS country_rows
FROM dated WHERE latest < DATE '2014-03-15' AND part <> 'f' GROUP BY customer_id
"""
