"""Lines read by the column order that their file's own header declares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefeed.operators import ingest
from carefeed.schema import COMPAT, HEADER_LABELS


def header_positions(lines: DataFrame) -> DataFrame:
    """``feed_file`` and ``positions``, the field of each staging column, for files with a usable header.

    The first header line counts. It is usable if each expected label stands in it exactly once; other labels may
    stand between them.
    """
    headers = ingest.with_fields(lines).filter(ingest.record_tag() == ingest.HEADER_TAG)
    first = headers.groupBy("feed_file").agg(F.min_by("_fields", F.struct("line_no", "line_id")).alias("fields"))
    labels = first.select("feed_file", F.slice("fields", 3, F.size("fields")).alias("labels"))
    expected = F.filter("labels", lambda label: label.isin(*HEADER_LABELS))
    usable = labels.filter((F.size(expected) == len(HEADER_LABELS)) & (F.size(F.array_distinct(expected)) == len(HEADER_LABELS)))
    places = [(F.array_position("labels", name) + 1).cast("int") for name in HEADER_LABELS]
    return usable.select("feed_file", F.array(*places).alias("positions"))


def classify_by_header(lines: DataFrame, mode: str = COMPAT) -> DataFrame:
    """``ingest.classify_lines`` with the fields of every line put into the standard order first.

    A line that ends before the last of its file's ten positions has too few fields. Files without a usable header
    have the standard order.
    """
    split = ingest.with_fields(lines).withColumnRenamed("_fields", "_sent").join(header_positions(lines), "feed_file", "left")
    tag = F.slice("_sent", 1, 2)
    ordered = F.concat(tag, F.transform("positions", lambda at: F.get("_sent", at)))
    complete = F.size("_sent") > F.array_max("positions")
    fields = F.when(F.col("positions").isNull(), F.col("_sent")).when(complete, ordered).otherwise(tag)
    return ingest.classify_fields(ingest.computed_once(split, "_fields", fields), lines.columns, mode)
