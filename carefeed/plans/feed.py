"""Feed-level reports: parse, rejects, outcomes and field views of feed lines.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame; none writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.functions import elapsed_days, period_days
from carefeed.operators import ingest, records
from carefeed.plans._sql import STAGING_COLS, duck_age, duck_classified, duck_elapsed_days, duck_period_days, duck_route
from carefeed.schema import COMPAT, CORRECTED
from carefeed.sources.tables import TableSet

REPORT_AS_OF = "2024-03-15"


def parse_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows of the well-formed detail records (compat)."""
    return ingest.parse_lines(TableSet(spark, tables_dir).feed_lines, COMPAT)


def parse_feed_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows with the real last-consultation date."""
    return ingest.parse_lines(TableSet(spark, tables_dir).feed_lines, CORRECTED)


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed line with its first reject reason (compat)."""
    return ingest.feed_rejects(TableSet(spark, tables_dir).feed_lines, COMPAT)


def feed_rejects_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines when the consultation date is checked too."""
    return ingest.feed_rejects(TableSet(spark, tables_dir).feed_lines, CORRECTED)


def feed_line_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as ok, skip or its reject reason."""
    return ingest.line_outcomes(TableSet(spark, tables_dir).feed_lines, COMPAT)


def detail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines tagged exactly D, malformed ones included."""
    return ingest.detail_lines(TableSet(spark, tables_dir).feed_lines)


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per positional field of every line."""
    return ingest.field_rows(TableSet(spark, tables_dir).feed_lines)


def compat_staged():
    """Among lines classified in corrected mode, those the compat parse stages."""
    o = F.col("outcome")
    return (o == ingest.OK) | ((o == ingest.BAD_LAST_CONSULTED_DATE) & F.col("dob").isNotNull())


def mode_comparison(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Per staged line, where the compat and corrected consultation values differ.

    One classification pass in corrected mode gives both views: a line the
    compat parse stages is, in corrected mode, either staged too or rejected
    for its consultation date while its birth date is valid (that check
    comes later in the reject order); its compat date is the open date
    exactly when field 5 is non-empty.
    """
    lines = TableSet(spark, tables_dir).feed_lines
    df = ingest.classify_lines(lines, CORRECTED).filter(compat_staged())
    rejected = F.col("outcome") == ingest.BAD_LAST_CONSULTED_DATE
    compat_date = F.when(rejected | F.col("last_consulted_date").isNotNull(), F.col("open_date"))
    corrected_date = F.when(~rejected, F.col("last_consulted_date"))
    out = df.select(
        "line_id",
        "customer_id",
        compat_date.alias("compat_date"),
        corrected_date.alias("corrected_date"),
        period_days(compat_date, as_of).alias("compat_days"),
        F.when(~rejected, elapsed_days(F.col("last_consulted_date"), as_of)).cast("int").alias("corrected_days"),
        rejected.alias("corrected_rejected"),
    )
    same = F.col("compat_date").eqNullSafe(F.col("corrected_date")) & F.col("compat_days").eqNullSafe(
        F.col("corrected_days")
    )
    return out.filter(~same)


PARSE_FEED_SQL = f"""
SELECT line_id, {STAGING_COLS}
FROM ({duck_classified('compat')}) x WHERE outcome = 'ok'
"""

PARSE_FEED_CORRECTED_SQL = f"""
SELECT line_id, {STAGING_COLS}
FROM ({duck_classified('corrected')}) x WHERE outcome = 'ok'
"""

FEED_REJECTS_SQL = f"""
SELECT line_id, value, outcome AS reject_reason
FROM ({duck_classified('compat')}) x WHERE outcome NOT IN ('ok', 'skip')
"""

FEED_REJECTS_CORRECTED_SQL = f"""
SELECT line_id, value, outcome AS reject_reason
FROM ({duck_classified('corrected')}) x WHERE outcome NOT IN ('ok', 'skip')
"""

FEED_LINE_OUTCOMES_SQL = f"""
SELECT line_id, feed_file, line_no, outcome FROM ({duck_classified('compat')}) x
"""

DETAIL_LINES_SQL = f"""
SELECT line_id, value FROM ({duck_classified('compat')}) x WHERE tag = 'D'
"""

SPLIT_FIELDS_SQL = f"""
SELECT line_id, CAST(pos AS INT) AS pos, field FROM (
  SELECT line_id, generate_subscripts(fields, 1) - 1 AS pos, unnest(fields) AS field
  FROM ({duck_classified('compat')}) x
) y
"""

MODE_COMPARISON_SQL = f"""
SELECT line_id, customer_id, compat_date, corrected_date, compat_days, corrected_days, corrected_rejected
FROM (
  SELECT line_id, customer_id, compat_date, corrected_date,
         {duck_period_days('compat_date')} AS compat_days,
         CASE WHEN NOT corrected_rejected THEN {duck_elapsed_days('corrected_date')} END AS corrected_days,
         corrected_rejected
  FROM (
    SELECT line_id, customer_id, last_consulted_date AS compat_date,
           CASE WHEN raw_lcd <> '' THEN lcd_parsed END AS corrected_date,
           (raw_lcd <> '' AND lcd_parsed IS NULL) AS corrected_rejected
    FROM ({duck_classified('compat')}) x WHERE outcome = 'ok'
  ) y
) z
WHERE compat_date IS DISTINCT FROM corrected_date OR compat_days IS DISTINCT FROM corrected_days
"""


def routed_feed(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The whole two-stage computation without storage: which feed records
    reach each country table, with age and days since consultation."""
    staged = ingest.parse_lines(TableSet(spark, tables_dir).feed_lines, COMPAT)
    rows = records.routed(records.with_target_table(records.enrich(staged, as_of, COMPAT)))
    return rows.select("line_id", "target_table", *records.COUNTRY_COLUMNS)


ROUTED_FEED_SQL = f"""
SELECT line_id, target_table, {STAGING_COLS}, age, days_since_last_consulted FROM (
  SELECT *, {duck_route('country')} AS target_table, {duck_age('dob')} AS age,
         {duck_period_days('last_consulted_date')} AS days_since_last_consulted
  FROM ({duck_classified('compat')}) x WHERE outcome = 'ok'
) y WHERE target_table IS NOT NULL
"""
