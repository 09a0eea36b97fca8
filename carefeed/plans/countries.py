"""Reports over the rows the country load writes (routed, enriched staging).

Each report recomputes those rows from staging at the report date rather
than reading the stored country tables, whose derived values go stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.operators import ingest, records, reports
from carefeed.plans._sql import duck_classified, duck_country_rows, duck_elapsed_days, duck_route
from carefeed.schema import COMPAT, CORRECTED
from carefeed.sources.tables import TableSet

REPORT_AS_OF = "2024-03-15"

# HyperLogLog sketch size, log2 of its buckets: about 0.8% standard error,
# so a 5% error bound is six standard errors away. Sketches of small groups
# stay in their compact sparse form.
SKETCH_LG_K = 14


def _rows(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, mode: str = COMPAT) -> DataFrame:
    return records.country_rows(TableSet(spark, tables_dir).staging_records, as_of, mode)


def load_countries_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routed, enriched rows without writing them."""
    return _rows(spark, tables_dir)


def country_customer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, customers, active rows and active customers per country table."""
    return reports.customer_counts(_rows(spark, tables_dir))


def age_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and customers per ten-year age band and country table."""
    return reports.age_bands(_rows(spark, tables_dir))


def doctor_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and rows per doctor and country table."""
    return reports.doctor_workload(_rows(spark, tables_dir))


def top_doctors_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten doctors with most customers per country table, ties kept."""
    return reports.top_doctors(_rows(spark, tables_dir), 10)


def vaccination_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each table's customers recorded with each vaccine."""
    return reports.vaccination_coverage(_rows(spark, tables_dir))


def consultation_recency_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and customers per elapsed-days bucket since last consultation."""
    return reports.recency_buckets(_rows(spark, tables_dir), REPORT_AS_OF)


def state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, customers, active rows and mean age per table and state."""
    return reports.state_summary(_rows(spark, tables_dir))


def open_year_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and customers per table and year of account opening."""
    return reports.open_year_cohorts(_rows(spark, tables_dir))


def age_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile age per country table."""
    return reports.age_quantiles(_rows(spark, tables_dir))


def overdue_consultations(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Routed customers last consulted over a year ago, or never (real dates)."""
    staged = ingest.parse_lines(TableSet(spark, tables_dir).feed_lines, CORRECTED, keep=())
    rows = records.routed(records.with_target_table(staged))
    latest = rows.groupBy("target_table", "customer_id").agg(F.max("last_consulted_date").alias("last_consulted_date"))
    days = F.datediff(F.lit(as_of).cast("date"), F.col("last_consulted_date"))
    out = latest.select("target_table", "customer_id", "last_consulted_date", days.cast("int").alias("days_since"))
    return out.filter(F.col("last_consulted_date").isNull() | (F.col("days_since") > 365))


def _per_file_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    staged = ingest.parse_lines(t.feed_lines, COMPAT, keep=("feed_file",))
    per_file = staged.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("_rows"), F.hll_sketch_agg("customer_id", SKETCH_LG_K).alias("_sketch")
    )
    return per_file.join(t.feed_files.select("feed_file", "site_code"), "feed_file")


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per country table and per sending site.

    Sites: one HyperLogLog sketch per file is built next to the data, so only
    sketches (a few KB per file) cross the join with the file manifest and
    the union per site.
    """
    tables = _rows(spark, tables_dir).groupBy("target_table").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_LG_K)).alias("approx_customers"),
    )
    sites = _per_file_sketches(spark, tables_dir).groupBy("site_code").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("approx_customers"),
    )
    return tables.select(
        F.lit("table").alias("scope"), F.col("target_table").alias("group_name"), "rows", "approx_customers"
    ).unionByName(
        sites.select(F.lit("site").alias("scope"), F.col("site_code").alias("group_name"), "rows", "approx_customers")
    )


_ROWS = f"WITH country_rows AS ({duck_country_rows()})"

COUNTRY_CUSTOMER_COUNTS_SQL = f"""{_ROWS}
SELECT target_table, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE is_active) AS active_rows,
       count(DISTINCT customer_id) FILTER (WHERE is_active) AS active_customers
FROM country_rows GROUP BY target_table
"""

AGE_BAND_DISTRIBUTION_SQL = f"""{_ROWS}
SELECT target_table, age_band, count(*) AS rows, count(DISTINCT customer_id) AS customers FROM (
  SELECT *, CASE WHEN age < 0 THEN 'negative' WHEN age >= 100 THEN '100+'
                 ELSE CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END AS age_band
  FROM country_rows) b
GROUP BY target_table, age_band
"""

DOCTOR_WORKLOAD_SQL = f"""{_ROWS}
SELECT target_table, doctor_name, count(DISTINCT customer_id) AS customers, count(*) AS rows
FROM country_rows GROUP BY target_table, doctor_name
"""

TOP_DOCTORS_PER_COUNTRY_SQL = f"""{_ROWS}
SELECT target_table, doctor_name, customers, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY target_table ORDER BY customers DESC) AS INT) AS rank FROM (
    SELECT target_table, doctor_name, count(DISTINCT customer_id) AS customers
    FROM country_rows WHERE doctor_name IS NOT NULL AND doctor_name <> '' GROUP BY target_table, doctor_name) w
) r WHERE rank <= 10
"""

VACCINATION_COVERAGE_SQL = f"""{_ROWS}
SELECT v.target_table, v.vaccine, v.customers, v.customers / t.total AS share FROM (
  SELECT target_table, upper(nullif(vaccination_id, '')) AS vaccine, count(DISTINCT customer_id) AS customers
  FROM country_rows GROUP BY ALL) v
JOIN (SELECT target_table, count(DISTINCT customer_id) AS total FROM country_rows GROUP BY ALL) t USING (target_table)
"""

CONSULTATION_RECENCY_BUCKETS_SQL = f"""{_ROWS}
SELECT target_table, bucket, count(*) AS rows, count(DISTINCT customer_id) AS customers FROM (
  SELECT *, CASE WHEN last_consulted_date IS NULL THEN 'never'
                 WHEN d < 0 THEN 'future' WHEN d <= 30 THEN '0-30' WHEN d <= 90 THEN '31-90'
                 WHEN d <= 365 THEN '91-365' ELSE '366+' END AS bucket
  FROM (SELECT *, {duck_elapsed_days('last_consulted_date')} AS d FROM country_rows) x) b
GROUP BY ALL
"""

STATE_SUMMARY_SQL = f"""{_ROWS}
SELECT target_table, state, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE is_active) AS active_rows, avg(age) AS avg_age
FROM country_rows GROUP BY target_table, state
"""

OPEN_YEAR_COHORTS_SQL = f"""{_ROWS}
SELECT target_table, CAST(year(open_date) AS INT) AS open_year, count(*) AS rows,
       count(DISTINCT customer_id) AS customers
FROM country_rows GROUP BY ALL
"""

OVERDUE_CONSULTATIONS_SQL = f"""
SELECT target_table, customer_id, last_consulted_date, days_since FROM (
  SELECT target_table, customer_id, max(last_consulted_date) AS last_consulted_date,
         CAST(DATE '2024-03-15' - max(last_consulted_date) AS INT) AS days_since
  FROM (SELECT *, {duck_route('country')} AS target_table FROM ({duck_classified('corrected')}) c WHERE outcome = 'ok') r
  WHERE target_table IS NOT NULL GROUP BY ALL
) x WHERE last_consulted_date IS NULL OR days_since > 365
"""
