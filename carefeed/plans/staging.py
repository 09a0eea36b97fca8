"""Staging-table reports: conform, enrich, route, quality and copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.operators import constraints, dedupe, identity, quality, records
from carefeed.plans._sql import (
    COUNTRY_COLS,
    STAGING_COLS,
    duck_age,
    duck_conformed,
    duck_elapsed_days,
    duck_period_days,
    duck_route,
)
from carefeed.schema import COMPAT, CORRECTED, COUNTRY_COLUMNS, STAGING_COLUMNS, STAGING_TABLE
from carefeed.sources.tables import TableSet

REPORT_AS_OF = "2024-03-15"


def staging_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten typed staging columns; fails on a row without a required date."""
    return records.conform_staging(TableSet(spark, tables_dir).staging_records)


def enrich(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Every staging row with age and the period's days part (compat)."""
    return records.enrich(records.conform_staging(TableSet(spark, tables_dir).staging_records), as_of, COMPAT)


def enrich_corrected(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Every staging row with age and elapsed days since consultation."""
    return records.enrich(records.conform_staging(TableSet(spark, tables_dir).staging_records), as_of, CORRECTED)


def country_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staging row tagged with its country table, NULL when unrouted."""
    return records.with_target_table(records.conform_staging(TableSet(spark, tables_dir).staging_records))


def route_with_route_table(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Enriched staging rows routed by the enabled entries of the route table."""
    t = TableSet(spark, tables_dir)
    enriched = records.enrich(records.conform_staging(t.staging_records), as_of, COMPAT)
    return records.route_by_table(enriched, t.route_codes).select("target_table", *COUNTRY_COLUMNS)


def staging_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows breaking a declared not-null or length rule of staging."""
    t = TableSet(spark, tables_dir)
    rules = constraints.collect_rules(t.column_rules)
    checked = t.staging_records.withColumn("reject_reason", constraints.staging_violation(rules, STAGING_TABLE))
    return checked.filter(F.col("reject_reason").isNotNull()).select(*STAGING_COLUMNS, "reject_reason")


def staging_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, empty and distinct values of each staging column."""
    return quality.quality_profile(TableSet(spark, tables_dir).staging_records)


def date_anomalies(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Staging records with impossible or suspicious dates."""
    return quality.date_anomalies(TableSet(spark, tables_dir).staging_records, as_of)


def unrouted_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored country values that reach no country table."""
    return quality.unrouted_countries(TableSet(spark, tables_dir).staging_records)


def customer_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids used for more than one person."""
    return quality.customer_id_conflicts(TableSet(spark, tables_dir).staging_records)


def staging_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct staging record with its copy count."""
    return dedupe.with_copies(TableSet(spark, tables_dir).staging_records, STAGING_COLUMNS)


def country_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct country-table record with its copy count."""
    return dedupe.with_copies(TableSet(spark, tables_dir).country_records, ["target_table", *COUNTRY_COLUMNS])


def latest_record_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently consulted staging record of each customer id."""
    return dedupe.latest_per_customer(TableSet(spark, tables_dir).staging_records)


def reconcile_staging_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed staging records whose count differs from the country tables'."""
    t = TableSet(spark, tables_dir)
    key = ["target_table", *STAGING_COLUMNS]
    left = records.routed(
        records.with_target_table(t.staging_records.withColumn("is_active", F.coalesce("is_active", F.lit(False))))
    ).select(*key)
    return dedupe.reconcile(left, t.country_records.select(*key), key)


STAGING_CONFORM_SQL = duck_conformed()

ENRICH_SQL = f"""
SELECT {STAGING_COLS}, {duck_age('dob')} AS age,
       {duck_period_days('last_consulted_date')} AS days_since_last_consulted
FROM ({duck_conformed()}) c
"""

ENRICH_CORRECTED_SQL = f"""
SELECT {STAGING_COLS}, {duck_age('dob')} AS age,
       {duck_elapsed_days('last_consulted_date')} AS days_since_last_consulted
FROM ({duck_conformed()}) c
"""

COUNTRY_ROUTE_SQL = f"""
SELECT {STAGING_COLS}, {duck_route('country')} AS target_table FROM ({duck_conformed()}) c
"""

ROUTE_WITH_ROUTE_TABLE_SQL = f"""
SELECT r.target_table, {', '.join('e.' + c for c in COUNTRY_COLUMNS)}
FROM (SELECT *, {duck_age('dob')} AS age,
             {duck_period_days('last_consulted_date')} AS days_since_last_consulted
      FROM ({duck_conformed()}) c) e
JOIN route_codes r ON r.country_code = upper(e.country) AND r.enabled
"""

_STAGING_RULE_CHECKS = """
  CASE
    WHEN rn.customer_name AND s.customer_name IS NULL THEN 'not_null:customer_name'
    WHEN length(s.customer_name) > rl.customer_name THEN 'too_long:customer_name'
    WHEN rn.customer_id AND s.customer_id IS NULL THEN 'not_null:customer_id'
    WHEN length(s.customer_id) > rl.customer_id THEN 'too_long:customer_id'
    WHEN rn.open_date AND s.open_date IS NULL THEN 'not_null:open_date'
    WHEN rn.last_consulted_date AND s.last_consulted_date IS NULL THEN 'not_null:last_consulted_date'
    WHEN rn.vaccination_id AND s.vaccination_id IS NULL THEN 'not_null:vaccination_id'
    WHEN length(s.vaccination_id) > rl.vaccination_id THEN 'too_long:vaccination_id'
    WHEN rn.doctor_name AND s.doctor_name IS NULL THEN 'not_null:doctor_name'
    WHEN length(s.doctor_name) > rl.doctor_name THEN 'too_long:doctor_name'
    WHEN rn.state AND s.state IS NULL THEN 'not_null:state'
    WHEN length(s.state) > rl.state THEN 'too_long:state'
    WHEN rn.country AND s.country IS NULL THEN 'not_null:country'
    WHEN length(s.country) > rl.country THEN 'too_long:country'
    WHEN rn.dob AND s.dob IS NULL THEN 'not_null:dob'
    WHEN rn.is_active AND s.is_active IS NULL THEN 'not_null:is_active'
  END"""


def _rule_pivot(kind: str, table: str) -> str:
    col = "not_null" if kind == "nn" else "max_length"
    agg = "bool_or" if kind == "nn" else "max"
    cols = ", ".join(f"{agg}(CASE WHEN column_name = '{c}' THEN {col} END) AS {c}" for c in STAGING_COLUMNS)
    return f"(SELECT {cols} FROM column_rules WHERE target_table = '{table}')"


STAGING_CONSTRAINT_CHECK_SQL = f"""
SELECT {STAGING_COLS}, reject_reason FROM (
  SELECT s.*, {_STAGING_RULE_CHECKS} AS reject_reason
  FROM staging_records s, {_rule_pivot('nn', STAGING_TABLE)} rn, {_rule_pivot('len', STAGING_TABLE)} rl
) x WHERE reject_reason IS NOT NULL
"""

STAGING_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
       {"count(*) FILTER (WHERE " + c + " = '')" if c in ('customer_name','customer_id','vaccination_id','doctor_name','state','country') else "CAST(0 AS BIGINT)"} AS empties,
       count(DISTINCT {c}) AS distinct_values FROM staging_records"""
    for c in STAGING_COLUMNS
)

DATE_ANOMALIES_SQL = """
SELECT customer_id, open_date, last_consulted_date, dob, anomaly, count(*) AS rows FROM (
  SELECT customer_id, open_date, last_consulted_date, dob, unnest(list_filter([
    CASE WHEN dob > DATE '2024-03-15' THEN 'dob_in_future' END,
    CASE WHEN open_date > DATE '2024-03-15' THEN 'open_in_future' END,
    CASE WHEN last_consulted_date > DATE '2024-03-15' THEN 'consult_in_future' END,
    CASE WHEN dob > open_date THEN 'dob_after_open' END,
    CASE WHEN last_consulted_date < open_date THEN 'consult_before_open' END,
    CASE WHEN AGE_EXPR > 120 THEN 'age_over_120' END], lambda x: x IS NOT NULL)) AS anomaly
  FROM staging_records
) a GROUP BY ALL
""".replace("AGE_EXPR", duck_age("dob"))

UNROUTED_COUNTRIES_SQL = f"""
SELECT country, upper(country) AS country_key, count(*) AS rows, count(DISTINCT customer_id) AS customers
FROM staging_records WHERE {duck_route('country')} IS NULL GROUP BY country
"""

CUSTOMER_ID_CONFLICTS_SQL = """
SELECT customer_id, variants, rows FROM (
  SELECT customer_id,
         count(DISTINCT CASE WHEN customer_name IS NOT NULL AND dob IS NOT NULL THEN (lower(customer_name), dob) END) AS variants,
         count(*) AS rows
  FROM staging_records GROUP BY customer_id
) x WHERE variants >= 2
"""

STAGING_DEDUPE_SQL = f"SELECT {STAGING_COLS}, count(*) AS copies FROM staging_records GROUP BY ALL"

COUNTRY_DEDUPE_SQL = f"SELECT target_table, {COUNTRY_COLS}, count(*) AS copies FROM country_records GROUP BY ALL"

LATEST_RECORD_PER_CUSTOMER_SQL = f"""
SELECT {STAGING_COLS}, records FROM (
  SELECT *, count(*) OVER (PARTITION BY customer_id) AS records,
         row_number() OVER (PARTITION BY customer_id ORDER BY last_consulted_date DESC NULLS LAST,
           open_date DESC NULLS LAST, customer_name ASC NULLS FIRST, vaccination_id ASC NULLS FIRST,
           doctor_name ASC NULLS FIRST, state ASC NULLS FIRST, country ASC NULLS FIRST,
           dob ASC NULLS FIRST, is_active ASC NULLS FIRST) AS rn
  FROM staging_records
) x WHERE rn = 1
"""

_RECONCILE_KEY = "target_table, " + STAGING_COLS

RECONCILE_STAGING_COUNTRIES_SQL = f"""
WITH l AS (
  SELECT {_RECONCILE_KEY}, count(*) AS n FROM (
    SELECT {duck_route('country')} AS target_table, customer_name, customer_id, open_date, last_consulted_date,
           vaccination_id, doctor_name, state, country, dob, coalesce(is_active, false) AS is_active
    FROM staging_records) s
  WHERE target_table IS NOT NULL GROUP BY ALL
), r AS (SELECT {_RECONCILE_KEY}, count(*) AS n FROM country_records GROUP BY ALL)
SELECT {', '.join(f'coalesce(l.{c}, r.{c}) AS {c}' for c in ['target_table', *STAGING_COLUMNS])},
       coalesce(l.n, 0) AS staging_copies, coalesce(r.n, 0) AS table_copies
FROM l FULL OUTER JOIN r ON {' AND '.join(f'l.{c} IS NOT DISTINCT FROM r.{c}' for c in ['target_table', *STAGING_COLUMNS])}
WHERE coalesce(l.n, 0) <> coalesce(r.n, 0)
"""


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids grouped transitively by shared name and birth date."""
    return identity.connected_ids(TableSet(spark, tables_dir).staging_records)

# Reachability closure over shared (lower-cased name, dob) links; the
# reference pairs ids within a key, which is fine for a test-sized table.
CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE
nodes AS (SELECT DISTINCT customer_id FROM staging_records WHERE customer_id NOT IN ('', '000000000')),
m AS (
  SELECT DISTINCT customer_id, lower(customer_name) AS n, dob FROM staging_records
  WHERE customer_id NOT IN ('', '000000000') AND customer_name IS NOT NULL AND customer_name <> ''
    AND dob IS NOT NULL
),
e AS (SELECT DISTINCT a.customer_id AS s, b.customer_id AS d FROM m a JOIN m b USING (n, dob)),
r(s, d) AS (
  SELECT customer_id, customer_id FROM nodes
  UNION
  SELECT r.s, e.d FROM r JOIN e ON e.s = r.d
)
SELECT s AS customer_id, min(d) AS cluster_id, count(*) AS cluster_size FROM r GROUP BY s
"""


def cluster_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids used for more than one person, beside the identity clusters they hold together."""
    return identity.cluster_conflicts(TableSet(spark, tables_dir).staging_records)


CLUSTER_CONFLICTS_SQL = f"""
WITH members AS (
  SELECT DISTINCT customer_id, lower(customer_name) AS n, dob FROM staging_records
  WHERE customer_id NOT IN ('', '000000000') AND customer_name <> '' AND dob IS NOT NULL
)
SELECT c.customer_id, c.variants, c.rows, i.cluster_id, i.cluster_size,
       (SELECT count(*) FROM members m WHERE m.customer_id = c.customer_id AND EXISTS (
          SELECT 1 FROM members o WHERE o.customer_id <> m.customer_id AND o.n = m.n AND o.dob = m.dob)) AS shared_persons
FROM ({CUSTOMER_ID_CONFLICTS_SQL}) c LEFT JOIN ({CUSTOMER_IDENTITY_CLUSTERS_SQL}) i USING (customer_id)
"""
