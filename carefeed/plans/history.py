"""Reports on how customers' records changed over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carefeed.operators import history
from carefeed.plans._sql import duck_classified, duck_route
from carefeed.sources.tables import TableSet

REPORT_AS_OF = dt.date(2024, 3, 15)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every customer's record, with the dates between which it held."""
    t = TableSet(spark, tables_dir)
    return history.customer_versions(t.feed_lines, t.feed_files)


def month_end_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each country table at every month's end, and how many joined and left."""
    return history.month_end_counts(customer_history(spark, tables_dir), REPORT_AS_OF)


_STATE = "customer_name, open_date, vaccination_id, doctor_name, state, country, dob, is_active"

CUSTOMER_HISTORY_SQL = f"""
WITH days AS (
  SELECT customer_id, feed_date, {_STATE} FROM (
    SELECT o.*, f.feed_date, row_number() OVER (PARTITION BY o.customer_id, f.feed_date
             ORDER BY f.received_at DESC, o.feed_file DESC, o.line_no DESC, o.line_id DESC) AS rn
    FROM ({duck_classified('compat')}) o JOIN feed_files f USING (feed_file) WHERE o.outcome = 'ok'
  ) x WHERE rn = 1
),
changed AS (
  SELECT * FROM (
    SELECT *, row({_STATE}) AS now_state, lag(row({_STATE})) OVER (PARTITION BY customer_id ORDER BY feed_date) AS before FROM days
  ) y WHERE now_state IS DISTINCT FROM before
)
SELECT customer_id, feed_date AS valid_from,
       CAST(lead(feed_date) OVER (PARTITION BY customer_id ORDER BY feed_date) - 1 AS DATE) AS valid_to, {_STATE}
FROM changed
"""

# Every customer at every month's end, which is fine for a test-sized table.
MONTH_END_CUSTOMERS_SQL = f"""
WITH versions AS ({CUSTOMER_HISTORY_SQL}),
ends AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(valid_from)), DATE '2024-02-01', INTERVAL 1 MONTH)) AS DATE) AS m FROM versions
),
held AS (
  SELECT last_day(m) AS month_end, customer_id, {duck_route('country')} AS target_table, is_active
  FROM ends JOIN versions ON valid_from <= last_day(m) AND (valid_to IS NULL OR valid_to >= last_day(m))
),
inside AS (SELECT * FROM held WHERE target_table IS NOT NULL),
later AS (
  SELECT last_day(month_end + INTERVAL 1 DAY) AS month_end, customer_id, target_table FROM inside
  WHERE month_end < DATE '2024-02-29'
)
SELECT coalesce(a.month_end, b.month_end) AS month_end, coalesce(a.target_table, b.target_table) AS target_table,
       count(a.customer_id) AS customers, count(*) FILTER (WHERE a.is_active) AS active,
       count(*) FILTER (WHERE b.customer_id IS NULL) AS joined, count(*) FILTER (WHERE a.customer_id IS NULL) AS left_table
FROM inside a FULL JOIN later b
  ON a.month_end = b.month_end AND a.customer_id = b.customer_id AND a.target_table = b.target_table
GROUP BY 1, 2
"""
