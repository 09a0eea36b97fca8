"""Repair of staged rows from the feed they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefeed.operators import ingest
from carefeed.schema import CORRECTED, STAGING_COLUMNS


def with_real_consultations(staging: DataFrame, lines: DataFrame) -> DataFrame:
    """``staging`` with the consultation dates that earlier loads overwrote by the open date, and a ``status``.

    A row whose two dates are equal is suspect. The latest date among the feed's records that equal it in all other
    columns replaces its own (``repaired``); without such a date it stays (``no_source``). Other rows are ``kept``.
    A null equals nothing, so rows with a null elsewhere have no source.
    """
    same = [c for c in STAGING_COLUMNS if c != "last_consulted_date"]
    sent = ingest.parse_lines(lines, CORRECTED, keep=()).filter("last_consulted_date IS NOT NULL")
    real = sent.groupBy(*same).agg(F.max("last_consulted_date").alias("_real"))
    real = real.select("_real", *[F.col(c).alias(f"_{c}") for c in same])
    suspect = F.coalesce(F.col("last_consulted_date") == F.col("open_date"), F.lit(False))
    matches = suspect
    for c in same:
        matches = matches & (F.col(c) == F.col(f"_{c}"))
    found = F.col("_real").isNotNull()
    dates = {"last_consulted_date": F.coalesce("_real", "last_consulted_date").alias("last_consulted_date")}
    return staging.select(*STAGING_COLUMNS).join(real, matches, "left").select(
        *[dates.get(c, F.col(c)) for c in STAGING_COLUMNS],
        F.when(~suspect, "kept").when(found, "repaired").otherwise("no_source").alias("status"),
    )
