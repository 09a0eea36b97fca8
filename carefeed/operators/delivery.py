"""Checks of delivered feed files: headers, trailers, copies, resends, lateness.

Line-level work is aggregated per file next to the data first; only those
per-file rows are joined with the file manifest, which is small next to the
lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carefeed.operators import ingest
from carefeed.operators.ingest import DETAIL_TAG, HEADER_TAG, TRAILER_TAG
from carefeed.schema import HEADER_LABELS, PLACEHOLDER_ID

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def lag_hours(received_at: Column, feed_date: Column) -> Column:
    """Hours from midnight UTC starting ``feed_date`` to ``received_at``."""
    start = F.unix_date(feed_date).cast("long") * _MICROS_PER_DAY
    return (F.unix_micros(received_at) - start) / _MICROS_PER_HOUR


def days_late(received_at: Column, feed_date: Column) -> Column:
    """Days after the day following the business date (0 or less is on time)."""
    return (F.datediff(utc_date(received_at), feed_date) - 1).cast("int")


def late_files(files: DataFrame) -> DataFrame:
    late = files.withColumn("days_late", days_late(F.col("received_at"), F.col("feed_date")))
    return late.filter(F.col("days_late") >= 1).select("feed_file", "site_code", "feed_date", "received_at", "days_late")


def arrival_lag_by_site(files: DataFrame) -> DataFrame:
    lag = lag_hours(F.col("received_at"), F.col("feed_date"))
    return files.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(days_late(F.col("received_at"), F.col("feed_date")) >= 1).alias("late_files"),
        F.avg(lag).alias("avg_lag_hours"),
        F.max(lag).alias("max_lag_hours"),
    )


def _tag() -> Column:
    return ingest.record_tag()


def trailer_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: detail lines, the last trailer's count, and status."""
    df = ingest.with_fields(lines)
    is_trailer = _tag() == TRAILER_TAG
    per_file = df.groupBy("feed_file").agg(
        F.count_if(_tag() == DETAIL_TAG).alias("_details"),
        F.max(F.when(is_trailer, F.struct(F.col("line_no"), F.get(F.col("_fields"), 2).alias("count")))).alias("_last"),
    )
    declared_text = F.col("_last")["count"]
    declared = F.when(declared_text.rlike(r"^[0-9]+$"), declared_text.try_cast("long"))
    out = files.select("feed_file").join(per_file, "feed_file", "left").select(
        "feed_file",
        F.coalesce(F.col("_details"), F.lit(0)).cast("long").alias("detail_lines"),
        declared.alias("declared"),
    )
    status = (
        F.when(F.col("declared").isNull(), F.lit("missing"))
        .when(F.col("declared") == F.col("detail_lines"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return out.withColumn("status", status)


def header_checks(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: header count, header on line 1, labels as expected."""
    df = ingest.with_fields(lines)
    f = F.col("_fields")
    is_header = _tag() == HEADER_TAG
    labels_match = _header_matches(f)
    per_file = df.groupBy("feed_file").agg(
        F.count_if(is_header).alias("_headers"),
        F.max(F.when(F.col("line_no") == 1, is_header)).alias("_first"),
        F.bool_and(F.when(is_header, labels_match)).alias("labels_ok"),
    )
    return files.select("feed_file").join(per_file, "feed_file", "left").select(
        "feed_file",
        F.coalesce(F.col("_headers"), F.lit(0)).cast("int").alias("headers"),
        F.coalesce(F.col("_first"), F.lit(False)).alias("header_first"),
        "labels_ok",
    )


def duplicate_details(lines: DataFrame) -> DataFrame:
    """Detail contents held by two or more lines, within or across files."""
    contents = ingest.detail_contents(lines)
    per_file = contents.groupBy("content", "feed_file").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first")
    )
    per_content = per_file.groupBy("content").agg(
        F.sum("_n").cast("long").alias("occurrences"),
        F.count(F.lit(1)).alias("files"),
        F.min("_first").alias("first_line_id"),
    )
    return per_content.filter(F.col("occurrences") >= 2)


def resend_diff(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per resent file: detail records kept, added and dropped against the
    file it replaces, comparing the two files' multisets of contents."""
    resent = files.filter(F.col("resend_of").isNotNull()).select("feed_file", "resend_of")
    # Only resent files and the files they replace are compared: select their
    # lines before counting contents, so other files' lines never shuffle.
    involved = resent.select("feed_file").union(resent.select(F.col("resend_of").alias("feed_file"))).distinct()
    counts = (
        ingest.detail_contents(lines.join(involved, "feed_file", "left_semi"), keep=("feed_file",))
        .groupBy("feed_file", "content")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    new = resent.join(counts.withColumnRenamed("_n", "_new"), "feed_file")
    old = resent.join(
        counts.select(F.col("feed_file").alias("resend_of"), "content", F.col("_n").alias("_old")), "resend_of"
    )
    both = new.join(old, ["feed_file", "resend_of", "content"], "full")
    n, o = F.coalesce("_new", F.lit(0)), F.coalesce("_old", F.lit(0))
    per_file = both.groupBy("feed_file", "resend_of").agg(
        F.sum(F.least(n, o)).alias("_kept"), F.sum(n).alias("_new_total"), F.sum(o).alias("_old_total")
    )
    out = resent.join(per_file, ["feed_file", "resend_of"], "left")
    kept = F.coalesce("_kept", F.lit(0))
    return out.select(
        "feed_file",
        "resend_of",
        kept.cast("long").alias("kept"),
        (F.coalesce("_new_total", F.lit(0)) - kept).cast("long").alias("added"),
        (F.coalesce("_old_total", F.lit(0)) - kept).cast("long").alias("dropped"),
    )


def per_file_outcomes(lines: DataFrame) -> DataFrame:
    """Per file: lines, detail lines, staged, skipped and rejected lines."""
    o = F.col("outcome")
    classified = ingest.line_outcomes(lines, keep=("feed_file",))
    return classified.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~o.isin(ingest.SKIP, ingest.NO_RECORD_TAG)).alias("detail_lines"),
        F.count_if(o == ingest.OK).alias("staged_lines"),
        F.count_if(o == ingest.SKIP).alias("skipped_lines"),
        F.count_if(ingest.is_rejected(o)).alias("rejected_lines"),
    )


def site_daily_volume(lines: DataFrame, files: DataFrame) -> DataFrame:
    per_file = per_file_outcomes(lines)
    joined = files.select("feed_file", "site_code", "feed_date").join(per_file, "feed_file", "left")
    def z(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)

    return joined.groupBy("site_code", "feed_date").agg(
        F.count(F.lit(1)).alias("files"), z("lines"), z("detail_lines"), z("staged_lines"), z("rejected_lines")
    )


def reject_summary(lines: DataFrame, files: DataFrame) -> DataFrame:
    rejects = ingest.feed_rejects(lines, keep=("feed_file",))
    per = rejects.groupBy("feed_file", "reject_reason").agg(F.count(F.lit(1)).alias("lines"))
    return per.join(files.select("feed_file", "site_code"), "feed_file", "left").select(
        "feed_file", "reject_reason", "site_code", "lines"
    )


def visit_counts(staged: DataFrame, files: DataFrame) -> DataFrame:
    """Per customer id over staged lines: lines, files and business-date span."""
    per_file = staged.groupBy("customer_id", "feed_file").agg(F.count(F.lit(1)).alias("_n"))
    dated = per_file.join(files.select("feed_file", "feed_date"), "feed_file", "left")
    return dated.groupBy("customer_id").agg(
        F.sum("_n").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("files"),
        F.min("feed_date").alias("first_feed_date"),
        F.max("feed_date").alias("last_feed_date"),
    )


def first_seen(visits: DataFrame) -> DataFrame:
    return visits.groupBy(F.col("first_feed_date").alias("feed_date")).agg(F.count(F.lit(1)).alias("new_customers"))


def placeholder_share(staged: DataFrame, files: DataFrame) -> DataFrame:
    per_file = staged.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("_staged"), F.count_if(F.col("customer_id") == PLACEHOLDER_ID).alias("_placeholder")
    )
    per_site = per_file.join(files.select("feed_file", "site_code"), "feed_file").groupBy("site_code").agg(
        F.sum("_staged").cast("long").alias("staged_lines"), F.sum("_placeholder").cast("long").alias("placeholder_lines")
    )
    return per_site.withColumn("share", F.col("placeholder_lines") / F.col("staged_lines"))


def _header_matches(f: Column) -> Column:
    expected = F.array(*[F.lit(x) for x in HEADER_LABELS])
    return (F.size(f) == len(HEADER_LABELS) + 2) & (F.slice(f, 3, len(HEADER_LABELS)) == expected)


def site_scorecard(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per sending site: delivery timeliness, resends, line quality, placeholder
    ids and trailer or header problems.

    One pass over the lines: every per-file measure (outcomes, last trailer,
    headers) is one aggregate per file, joined with the manifest and summed
    per site.
    """
    o = F.col("outcome")
    f = F.col("_fields")
    tag = F.get(f, 1)
    classified = ingest.classify_lines(lines, keep_fields=True)
    per_file = classified.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(o == ingest.OK).alias("_staged"),
        F.count_if(ingest.is_rejected(o)).alias("_rejected"),
        F.count_if((o == ingest.OK) & (F.col("customer_id") == PLACEHOLDER_ID)).alias("_placeholder"),
        F.count_if(tag == DETAIL_TAG).alias("_details"),
        F.max(F.when(tag == TRAILER_TAG, F.struct(F.col("line_no"), F.get(f, 2).alias("count")))).alias("_last"),
        F.max(F.when(F.col("line_no") == 1, tag == HEADER_TAG)).alias("_first"),
        F.bool_and(F.when(tag == HEADER_TAG, _header_matches(f))).alias("_labels_ok"),
    )
    declared_text = F.col("_last")["count"]
    declared = F.when(declared_text.rlike(r"^[0-9]+$"), declared_text.try_cast("long"))
    trailer_bad = F.coalesce(declared != F.coalesce(F.col("_details"), F.lit(0)), F.lit(True))
    header_bad = ~F.coalesce(F.col("_first"), F.lit(False)) | ~F.coalesce(F.col("_labels_ok"), F.lit(False))
    joined = files.select(
        "feed_file",
        "site_code",
        (days_late(F.col("received_at"), F.col("feed_date")) >= 1).alias("_late"),
        F.col("resend_of").isNotNull().alias("_resent"),
    ).join(per_file, "feed_file", "left")

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    out = joined.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("_late").alias("late_files"),
        F.count_if("_resent").alias("resent_files"),
        F.count_if(trailer_bad).alias("trailer_problems"),
        F.count_if(header_bad).alias("header_problems"),
        total("_lines").alias("lines"),
        total("_staged").alias("staged_lines"),
        total("_rejected").alias("rejected_lines"),
        total("_placeholder").alias("placeholder_lines"),
    )
    return out.withColumns(
        {
            "reject_rate": F.when(F.col("lines") > 0, F.col("rejected_lines") / F.col("lines")),
            "placeholder_share": F.when(F.col("staged_lines") > 0, F.col("placeholder_lines") / F.col("staged_lines")),
        }
    )
