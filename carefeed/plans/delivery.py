"""Reports on delivered feed files and the customers they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carefeed.operators import delivery, ingest, reports
from carefeed.plans._sql import duck_classified
from carefeed.schema import COMPAT, HEADER_LABELS
from carefeed.sources.tables import TableSet


def feed_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per feed file and reason, with the sending site."""
    t = TableSet(spark, tables_dir)
    return delivery.reject_summary(t.feed_lines, t.feed_files)


def trailer_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's trailer count against the detail records it holds."""
    t = TableSet(spark, tables_dir)
    return delivery.trailer_counts(t.feed_lines, t.feed_files)


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each file opens with a header carrying the expected labels."""
    t = TableSet(spark, tables_dir)
    return delivery.header_checks(t.feed_lines, t.feed_files)


def duplicate_detail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail records delivered more than once."""
    return delivery.duplicate_details(TableSet(spark, tables_dir).feed_lines)


def resend_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records kept, added and dropped by each resent file."""
    t = TableSet(spark, tables_dir)
    return delivery.resend_diff(t.feed_lines, t.feed_files)


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that arrived after the day following their business date."""
    return delivery.late_files(TableSet(spark, tables_dir).feed_files)


def arrival_lag_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, late files and delivery lag per sending site."""
    return delivery.arrival_lag_by_site(TableSet(spark, tables_dir).feed_files)


def site_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines, detail, staged and rejected lines per site and date."""
    t = TableSet(spark, tables_dir)
    return delivery.site_daily_volume(t.feed_lines, t.feed_files)


def _staged(t: TableSet) -> DataFrame:
    return ingest.parse_lines(t.feed_lines, COMPAT, keep=("feed_file",))


def customer_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines, files and business-date span per customer id."""
    t = TableSet(spark, tables_dir)
    return delivery.visit_counts(_staged(t), t.feed_files)


def top_repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customer ids with most staged lines, ties kept."""
    visits = customer_visit_counts(spark, tables_dir)
    return reports.top_with_ties(visits, [], "lines", 20).select("customer_id", "lines", "files", "rank")


def first_seen_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids seen for the first time on each business date."""
    return delivery.first_seen(customer_visit_counts(spark, tables_dir))


def placeholder_share_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each site's staged records under the walk-in placeholder id."""
    t = TableSet(spark, tables_dir)
    return delivery.placeholder_share(_staged(t), t.feed_files)


_OUTCOMES = f"outcomes AS ({duck_classified('compat')})"
_UTC_DATE = "CAST(timezone('UTC', received_at) AS DATE)"

FEED_REJECT_SUMMARY_SQL = f"""WITH {_OUTCOMES}
SELECT o.feed_file, o.outcome AS reject_reason, f.site_code, count(*) AS lines
FROM outcomes o LEFT JOIN feed_files f USING (feed_file)
WHERE o.outcome NOT IN ('ok', 'skip') GROUP BY ALL
"""

TRAILER_COUNT_CHECK_SQL = f"""WITH {_OUTCOMES},
per_file AS (
  SELECT feed_file, count(*) FILTER (WHERE tag = 'D') AS details,
         arg_max(fields[3], line_no) FILTER (WHERE tag = 'T') AS last_count,
         count(*) FILTER (WHERE tag = 'T') AS trailers
  FROM outcomes GROUP BY feed_file
)
SELECT feed_file, detail_lines, declared,
       CASE WHEN declared IS NULL THEN 'missing' WHEN declared = detail_lines THEN 'match' ELSE 'mismatch' END AS status
FROM (
  SELECT f.feed_file, coalesce(p.details, 0) AS detail_lines,
         CASE WHEN regexp_full_match(p.last_count, '[0-9]+') THEN TRY_CAST(p.last_count AS BIGINT) END AS declared
  FROM feed_files f LEFT JOIN per_file p USING (feed_file)
) x
"""

_EXPECTED = "[" + ", ".join(f"'{x}'" for x in HEADER_LABELS) + "]"

HEADER_CHECK_SQL = f"""WITH {_OUTCOMES},
per_file AS (
  SELECT feed_file, count(*) FILTER (WHERE tag = 'H') AS headers,
         bool_or(line_no = 1 AND tag = 'H') AS first_is_header,
         bool_and(len(fields) = 12 AND fields[3:12] = {_EXPECTED}) FILTER (WHERE tag = 'H') AS labels_ok
  FROM outcomes GROUP BY feed_file
)
SELECT f.feed_file, CAST(coalesce(p.headers, 0) AS INT) AS headers,
       coalesce(p.first_is_header, false) AS header_first, p.labels_ok
FROM feed_files f LEFT JOIN per_file p USING (feed_file)
"""

DUPLICATE_DETAIL_LINES_SQL = f"""WITH {_OUTCOMES}
SELECT rtrim(stripped, '|') AS content, count(*) AS occurrences, count(DISTINCT feed_file) AS files,
       min(line_id) AS first_line_id
FROM outcomes WHERE tag = 'D' GROUP BY 1 HAVING count(*) >= 2
"""

RESEND_DIFF_SQL = f"""WITH {_OUTCOMES},
c AS (SELECT feed_file, rtrim(stripped, '|') AS content, count(*) AS n FROM outcomes WHERE tag = 'D' GROUP BY ALL),
r AS (SELECT feed_file, resend_of FROM feed_files WHERE resend_of IS NOT NULL),
a AS (SELECT r.feed_file, r.resend_of, c.content, c.n FROM r JOIN c ON c.feed_file = r.feed_file),
b AS (SELECT r.feed_file, r.resend_of, c.content, c.n FROM r JOIN c ON c.feed_file = r.resend_of),
j AS (
  SELECT coalesce(a.feed_file, b.feed_file) AS feed_file, coalesce(a.n, 0) AS nn, coalesce(b.n, 0) AS nold
  FROM a FULL OUTER JOIN b ON a.feed_file = b.feed_file AND a.content = b.content
),
s AS (SELECT feed_file, sum(least(nn, nold)) AS kept, sum(nn) AS tn, sum(nold) AS tol FROM j GROUP BY feed_file)
SELECT r.feed_file, r.resend_of, CAST(coalesce(s.kept, 0) AS BIGINT) AS kept,
       CAST(coalesce(s.tn, 0) - coalesce(s.kept, 0) AS BIGINT) AS added,
       CAST(coalesce(s.tol, 0) - coalesce(s.kept, 0) AS BIGINT) AS dropped
FROM r LEFT JOIN s USING (feed_file)
"""

LATE_FILES_SQL = f"""
SELECT feed_file, site_code, feed_date, received_at, CAST({_UTC_DATE} - feed_date - 1 AS INT) AS days_late
FROM feed_files WHERE {_UTC_DATE} - feed_date - 1 >= 1
"""

ARRIVAL_LAG_BY_SITE_SQL = f"""
SELECT site_code, count(*) AS files, count(*) FILTER (WHERE {_UTC_DATE} - feed_date - 1 >= 1) AS late_files,
       avg(lag) AS avg_lag_hours, max(lag) AS max_lag_hours
FROM (SELECT *, (epoch_us(received_at) - epoch_us(CAST(feed_date AS TIMESTAMP))) / 3600000000.0 AS lag FROM feed_files) f
GROUP BY site_code
"""

SITE_DAILY_VOLUME_SQL = f"""WITH {_OUTCOMES},
p AS (
  SELECT feed_file, count(*) AS lines, count(*) FILTER (WHERE tag = 'D') AS detail_lines,
         count(*) FILTER (WHERE outcome = 'ok') AS staged_lines,
         count(*) FILTER (WHERE outcome NOT IN ('ok', 'skip')) AS rejected_lines
  FROM outcomes GROUP BY feed_file
)
SELECT f.site_code, f.feed_date, count(*) AS files, CAST(coalesce(sum(p.lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(p.detail_lines), 0) AS BIGINT) AS detail_lines,
       CAST(coalesce(sum(p.staged_lines), 0) AS BIGINT) AS staged_lines,
       CAST(coalesce(sum(p.rejected_lines), 0) AS BIGINT) AS rejected_lines
FROM feed_files f LEFT JOIN p USING (feed_file) GROUP BY f.site_code, f.feed_date
"""

_VISITS = f"""{_OUTCOMES},
visits AS (
  SELECT o.customer_id, count(*) AS lines, count(DISTINCT o.feed_file) AS files,
         min(f.feed_date) AS first_feed_date, max(f.feed_date) AS last_feed_date
  FROM outcomes o LEFT JOIN feed_files f USING (feed_file) WHERE o.outcome = 'ok' GROUP BY o.customer_id
)"""

CUSTOMER_VISIT_COUNTS_SQL = f"WITH {_VISITS} SELECT * FROM visits"

TOP_REPEAT_CUSTOMERS_SQL = f"""WITH {_VISITS}
SELECT customer_id, lines, files, rank FROM (
  SELECT *, CAST(rank() OVER (ORDER BY lines DESC) AS INT) AS rank FROM visits) r
WHERE rank <= 20
"""

FIRST_SEEN_CUSTOMERS_SQL = f"""WITH {_VISITS}
SELECT first_feed_date AS feed_date, count(*) AS new_customers FROM visits GROUP BY 1
"""

PLACEHOLDER_SHARE_BY_SITE_SQL = f"""WITH {_OUTCOMES}
SELECT f.site_code, count(*) AS staged_lines, count(*) FILTER (WHERE o.customer_id = '000000000') AS placeholder_lines,
       count(*) FILTER (WHERE o.customer_id = '000000000') / count(*) AS share
FROM outcomes o JOIN feed_files f USING (feed_file) WHERE o.outcome = 'ok' GROUP BY f.site_code
"""


def site_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sending site: late and resent files, reject rate,
    placeholder share, and files with trailer or header problems."""
    t = TableSet(spark, tables_dir)
    return delivery.site_scorecard(t.feed_lines, t.feed_files)


SITE_SCORECARD_SQL = f"""WITH {_OUTCOMES},
per_file AS (
  SELECT feed_file, count(*) AS lines, count(*) FILTER (WHERE outcome = 'ok') AS staged,
         count(*) FILTER (WHERE outcome NOT IN ('ok', 'skip')) AS rejected,
         count(*) FILTER (WHERE outcome = 'ok' AND customer_id = '000000000') AS placeholder,
         count(*) FILTER (WHERE tag = 'D') AS details,
         arg_max(fields[3], line_no) FILTER (WHERE tag = 'T') AS last_count,
         count(*) FILTER (WHERE tag = 'H') AS headers,
         bool_or(line_no = 1 AND tag = 'H') AS first_is_header,
         bool_and(len(fields) = 12 AND fields[3:12] = {_EXPECTED}) FILTER (WHERE tag = 'H') AS labels_ok
  FROM outcomes GROUP BY feed_file
),
f AS (
  SELECT f.site_code, {_UTC_DATE} - f.feed_date - 1 >= 1 AS late, f.resend_of IS NOT NULL AS resent,
         coalesce(p.lines, 0) AS lines, coalesce(p.staged, 0) AS staged, coalesce(p.rejected, 0) AS rejected,
         coalesce(p.placeholder, 0) AS placeholder,
         coalesce(CASE WHEN regexp_full_match(p.last_count, '[0-9]+') THEN TRY_CAST(p.last_count AS BIGINT) END
                  IS DISTINCT FROM coalesce(p.details, 0), true) AS trailer_bad,
         NOT coalesce(p.first_is_header, false) OR NOT coalesce(p.labels_ok, false) AS header_bad
  FROM feed_files f LEFT JOIN per_file p USING (feed_file)
)
SELECT site_code, count(*) AS files, count(*) FILTER (WHERE late) AS late_files,
       count(*) FILTER (WHERE resent) AS resent_files, count(*) FILTER (WHERE trailer_bad) AS trailer_problems,
       count(*) FILTER (WHERE header_bad) AS header_problems, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(staged) AS BIGINT) AS staged_lines, CAST(sum(rejected) AS BIGINT) AS rejected_lines,
       CAST(sum(placeholder) AS BIGINT) AS placeholder_lines,
       CASE WHEN sum(lines) > 0 THEN sum(rejected) / sum(lines) END AS reject_rate,
       CASE WHEN sum(staged) > 0 THEN sum(placeholder) / sum(staged) END AS placeholder_share
FROM f GROUP BY site_code
"""
