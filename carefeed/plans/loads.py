"""The named load jobs, run against a folder of input tables.

Each function runs its job into new tables under the session's work folder
(``spark.checkpoint.dir``) and returns what the job wrote, read back, so a
caller sees the stored result rather than a recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.operators import constraints, records
from carefeed.plans import jobs, merge, resumable
from carefeed.schema import COMPAT, CORRECTED, COUNTRY_COLUMNS, DEFAULT_ROUTES, STAGING_COLUMNS
from carefeed.sources import catalog
from carefeed.sources.storage import (
    jdbc_table,
    parquet_table,
    read_country_tables,
    read_parquet,
)
from carefeed.sources.tables import TableSet, fresh_location
from carefeed.schema import struct_of
from carefeed.plans._sql import (
    STAGING_COLS,
    duck_age,
    duck_classified,
    duck_conformed,
    duck_country_rows,
    duck_period_days,
)

REPORT_AS_OF = "2024-03-15"
_STAGED_SCHEMA = struct_of("line_id", *STAGING_COLUMNS)


def _staging_run(spark: SparkSession, tables_dir: str, name: str, mode: str, on_malformed: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    root = fresh_location(spark, name)
    staging = parquet_table(f"{root}/staging")
    quarantine = parquet_table(f"{root}/quarantine")
    jobs.load_staging(t.feed_lines, staging, quarantine, mode, on_malformed, keep=("line_id",))
    return read_parquet(spark, _STAGED_SCHEMA, [staging.path])


def load_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines to staging, malformed lines quarantined (compat)."""
    return _staging_run(spark, tables_dir, "load_staging", COMPAT, "skip")


def load_staging_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines to staging with the real consultation date."""
    return _staging_run(spark, tables_dir, "load_staging_corrected", CORRECTED, "skip")


def load_staging_fail_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines to staging; any malformed line fails the load, appending nothing."""
    return _staging_run(spark, tables_dir, "load_staging_fail_fast", COMPAT, "fail")


def _country_run(spark: SparkSession, tables_dir: str, name: str, mode: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    root = fresh_location(spark, name)
    target = parquet_table(f"{root}/countries")
    jobs.load_countries(spark, parquet_table(f"{root}/staging", t.path("staging_records")), target, REPORT_AS_OF, mode)
    return read_country_tables(spark, target)


def load_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of staging, enriched and appended to the country tables (compat)."""
    return _country_run(spark, tables_dir, "load_countries", COMPAT)


def load_countries_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As load_countries with elapsed days since the last consultation."""
    return _country_run(spark, tables_dir, "load_countries_corrected", CORRECTED)


def country_fanout_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed rows written to one Parquet sub-folder per country table."""
    return _country_run(spark, tables_dir, "country_fanout_parquet", COMPAT)


def audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The console audit line of every enriched staging row (not written)."""
    staged = TableSet(spark, tables_dir).staging_records
    return records.audit_lines(records.enrich(records.conform_staging(staged), REPORT_AS_OF, COMPAT))


def full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed to staging (holding the earlier staging rows), then all of staging
    to empty country tables; returns the country rows."""
    t = TableSet(spark, tables_dir)
    root = fresh_location(spark, "full_load")
    staging = parquet_table(f"{root}/staging", t.path("staging_records"))
    target = parquet_table(f"{root}/countries")
    jobs.run_full_load(spark, t.feed_lines, staging, target, parquet_table(f"{root}/quarantine"), REPORT_AS_OF)
    return read_country_tables(spark, target)


def full_load_rerun(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """Table row counts after each of two full loads on the same inputs."""
    t = TableSet(spark, tables_dir)
    root = fresh_location(spark, "full_load_rerun")
    staging = parquet_table(f"{root}/staging", t.path("staging_records"))
    target = parquet_table(f"{root}/countries")
    stats = f"{root}/run_counts"
    for run in range(1, runs + 1):
        jobs.run_full_load(spark, t.feed_lines, staging, target, parquet_table(f"{root}/quarantine"), REPORT_AS_OF)
        counts = jobs.table_counts(spark, staging, target).select(F.lit(run).alias("run"), "table_name", "rows_after")
        counts.write.mode("append").parquet(stats)
    return spark.read.schema("run int, table_name string, rows_after long").parquet(stats)


def load_countries_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 2 checking declared rules and existing keys first; returns every
    routed row with its reject reason (NULL when it was appended)."""
    t = TableSet(spark, tables_dir)
    root = fresh_location(spark, "load_countries_checked")
    rules = [r for r in constraints.collect_rules(t.column_rules) if r.target_table in set(DEFAULT_ROUTES.values())]
    target = parquet_table(f"{root}/countries")
    rejects = parquet_table(f"{root}/rejects")
    jobs.load_countries_checked(
        spark,
        parquet_table(f"{root}/staging", t.path("staging_records")),
        target,
        rules,
        rejects,
        existing=t.country_records,
        as_of=REPORT_AS_OF,
    )
    accepted = read_country_tables(spark, target).withColumn("reject_reason", F.lit(None).cast("string"))
    refused = spark.read.parquet(rejects.path) if _has_rows(spark, rejects.path) else accepted.limit(0)
    return accepted.unionByName(refused.select(*accepted.columns))


def _has_rows(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def load_countries_jdbc(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Stage 2 into three relational tables over JDBC; returns what they hold.

    Without ``url`` an in-memory Derby database private to this JVM is used,
    which only a local-mode session can reach.
    """
    t = TableSet(spark, tables_dir)
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("pass the JDBC url of the country database")
        url = f"jdbc:derby:memory:carefeed_{uuid.uuid4().hex};create=true"
    target = jdbc_table(url, driver="org.apache.derby.jdbc.EmbeddedDriver", batchsize="1000", pushDownPredicate="false")
    staging = parquet_table(fresh_location(spark, "load_countries_jdbc"), t.path("staging_records"))
    jobs.load_countries(spark, staging, target, REPORT_AS_OF, COMPAT)
    return read_country_tables(spark, target)



def _staged_sql(mode: str = COMPAT) -> str:
    return f"SELECT {STAGING_COLS} FROM ({duck_classified(mode)}) x WHERE outcome = 'ok'"


LOAD_STAGING_SQL = f"SELECT line_id, {STAGING_COLS} FROM ({duck_classified('compat')}) x WHERE outcome = 'ok'"

LOAD_STAGING_CORRECTED_SQL = (
    f"SELECT line_id, {STAGING_COLS} FROM ({duck_classified('corrected')}) x WHERE outcome = 'ok'"
)

LOAD_COUNTRIES_SQL = duck_country_rows("compat")

LOAD_COUNTRIES_CORRECTED_SQL = duck_country_rows("corrected")

COUNTRY_FANOUT_PARQUET_SQL = LOAD_COUNTRIES_SQL

LOAD_COUNTRIES_JDBC_SQL = LOAD_COUNTRIES_SQL

FULL_LOAD_SQL = f"""
WITH staged AS ({_staged_sql()}),
all_staging AS (SELECT {STAGING_COLS} FROM staging_records UNION ALL SELECT * FROM staged)
{duck_country_rows('compat', 'all_staging')}
"""

FULL_LOAD_RERUN_SQL = f"""
WITH staged AS ({_staged_sql()}),
s0 AS (SELECT count(*) AS c FROM staging_records),
s AS (SELECT count(*) AS c FROM staged),
r0 AS (SELECT target_table, count(*) AS c FROM ({duck_country_rows('compat')}) x GROUP BY 1),
r AS (SELECT target_table, count(*) AS c FROM ({duck_country_rows('compat', 'staged')}) x GROUP BY 1),
runs AS (SELECT unnest([1, 2]) AS run),
names AS (SELECT unnest(['table_australia_ab', 'table_india_ab', 'table_usa_ab']) AS table_name)
SELECT CAST(run AS INT) AS run, 'customer_staging_ab' AS table_name, CAST(s0.c + run * s.c AS BIGINT) AS rows_after
FROM runs, s0, s
UNION ALL
SELECT CAST(run AS INT), table_name,
       CAST(coalesce(r0.c, 0) * run + coalesce(r.c, 0) * run * (run + 1) // 2 AS BIGINT)
FROM runs CROSS JOIN names LEFT JOIN r0 ON r0.target_table = names.table_name
LEFT JOIN r ON r.target_table = names.table_name
"""


def _quoted(c: str) -> str:
    return f"'''' || coalesce(CAST({c} AS VARCHAR), 'null') || ''''"


def _plain(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), 'null')"


AUDIT_TRAIL_SQL = f"""
SELECT 'Updated Customer : Customer{{customerName=' || {_quoted('customer_name')}
    || ', customerId=' || {_quoted('customer_id')} || ', openDate=' || {_plain('open_date')}
    || ', lastConsultedDate=' || {_plain('last_consulted_date')} || ', vaccinationId=' || {_quoted('vaccination_id')}
    || ', doctorName=' || {_quoted('doctor_name')} || ', state=' || {_quoted('state')}
    || ', country=' || {_quoted('country')} || ', dateOfBirth=' || {_plain('dob')}
    || ', isActive=' || {_plain('is_active')} || ', age=' || {_plain('age')}
    || ', daysSinceLastConsulted=' || {_plain('days_since_last_consulted')} || '}}' AS line
FROM (
  SELECT *, {duck_age('dob')} AS age, {duck_period_days('last_consulted_date')} AS days_since_last_consulted
  FROM ({duck_conformed()}) c
) e
"""

_ALL = ["target_table", *COUNTRY_COLUMNS]
_STRINGS = ["customer_name", "customer_id", "vaccination_id", "doctor_name", "state", "country"]

LOAD_COUNTRIES_CHECKED_SQL = f"""
WITH country_rows AS ({duck_country_rows('compat')}),
piv AS (
  SELECT target_table,
         {', '.join(f"bool_or(CASE WHEN column_name = '{c}' THEN not_null END) AS nn_{c}" for c in STAGING_COLUMNS)},
         {', '.join(f"max(CASE WHEN column_name = '{c}' THEN max_length END) AS len_{c}" for c in _STRINGS)}
  FROM column_rules GROUP BY target_table
),
checked AS (
  SELECT r.*, CASE
      WHEN {' OR '.join(f'(p.nn_{c} AND r.{c} IS NULL)' for c in STAGING_COLUMNS)} THEN 'not_null'
      WHEN {' OR '.join(f'coalesce(length(r.{c}) > p.len_{c}, false)' for c in _STRINGS)} THEN 'too_long'
    END AS first_reason
  FROM country_rows r LEFT JOIN piv p USING (target_table)
),
existing AS (SELECT DISTINCT target_table, customer_id FROM country_records),
ranked AS (
  SELECT c.*, e.customer_id IS NOT NULL AS present,
         row_number() OVER (PARTITION BY c.target_table, c.customer_id
                            ORDER BY {', '.join(f'c.{x} ASC NULLS FIRST' for x in COUNTRY_COLUMNS)}) AS rn
  FROM checked c LEFT JOIN existing e ON e.target_table = c.target_table AND e.customer_id = c.customer_id
  WHERE c.first_reason IS NULL
)
SELECT {', '.join(_ALL)}, first_reason AS reject_reason FROM checked WHERE first_reason IS NOT NULL
UNION ALL
SELECT {', '.join(_ALL)}, CASE WHEN present OR rn > 1 THEN 'duplicate_key' END AS reject_reason FROM ranked
"""


def resume_staging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every listed file not yet recorded as loaded; a rerun adds nothing."""
    t = TableSet(spark, tables_dir)
    root = fresh_location(spark, "resume_staging_load")
    resumable.load_new_files(spark, t.feed_lines, t.feed_files, root)
    resumable.load_new_files(spark, t.feed_lines, t.feed_files, root)
    return resumable.committed_staging(spark, root)


def incremental_country_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load staging rows into the country tables once each, over repeated runs."""
    t = TableSet(spark, tables_dir)
    root = fresh_location(spark, "incremental_country_load")
    target = parquet_table(f"{root}/countries")
    for _ in range(2):
        resumable.load_new_staging_rows(spark, t.path("staging_records"), target, f"{root}/checkpoint", REPORT_AS_OF)
    return read_country_tables(spark, target)


def country_tables_of(stored: DataFrame, location: str) -> dict[str, str]:
    """Country tables of the catalog made for one run, holding the rows of ``stored``."""
    run = uuid.uuid4().hex
    tables = {name: f"{name}_{run}" for name in DEFAULT_ROUTES.values()}
    catalog.replace_country_tables(stored, tables, location)
    return tables


def last_read(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """The rows of a run's country tables, whose names are given up; the rows stay."""
    rows = catalog.read_country_tables(spark, tables)
    for name in tables.values():
        spark.sql(f"DROP TABLE {name}")
    return rows


def country_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge freshly enriched staging rows into the country tables by
    (target_table, customer_id), in place; returns what the tables then hold."""
    t = TableSet(spark, tables_dir)
    root = fresh_location(spark, "country_upsert")
    tables = country_tables_of(t.country_records, f"{root}/before")
    merge.upsert_countries(spark, t.staging_records, tables, f"{root}/after", REPORT_AS_OF)
    return last_read(spark, tables)


def refresh_country_derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute age and days of the country tables' rows at the report date,
    in place; returns what the tables then hold."""
    root = fresh_location(spark, "refresh_country_derived")
    tables = country_tables_of(TableSet(spark, tables_dir).country_records, f"{root}/before")
    merge.refresh_countries(spark, tables, f"{root}/after", REPORT_AS_OF)
    return last_read(spark, tables)


RESUME_STAGING_LOAD_SQL = (
    f"SELECT line_id, feed_file, {STAGING_COLS} FROM ({duck_classified('compat')}) x WHERE outcome = 'ok'"
)

INCREMENTAL_COUNTRY_LOAD_SQL = LOAD_COUNTRIES_SQL

COUNTRY_UPSERT_SQL = f"""
WITH src AS ({duck_country_rows('compat')}),
chosen AS (
  SELECT {', '.join(_ALL)} FROM (
    SELECT *, row_number() OVER (PARTITION BY target_table, customer_id ORDER BY
      last_consulted_date DESC NULLS LAST, open_date DESC NULLS LAST,
      {', '.join(f'{c} ASC NULLS FIRST' for c in COUNTRY_COLUMNS if c not in ('customer_id', 'open_date', 'last_consulted_date'))}) AS rn
    FROM src) s WHERE rn = 1
)
SELECT {', '.join(_ALL)} FROM country_records t
WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.target_table = t.target_table AND c.customer_id = t.customer_id)
UNION ALL
SELECT {', '.join(_ALL)} FROM chosen
"""

REFRESH_COUNTRY_DERIVED_SQL = f"""
SELECT target_table, {STAGING_COLS}, {duck_age('dob')} AS age,
       {duck_period_days('last_consulted_date')} AS days_since_last_consulted
FROM country_records
"""
