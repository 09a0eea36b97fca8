"""Which delivered files are current, and which a later file replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefeed.operators.components import connected_components


def current_files(files: DataFrame, held_back: DataFrame | None = None) -> DataFrame:
    """Every listed ``feed_file`` with the ``current_file`` of its delivery.

    A resent file and the one it names belong to one delivery, and so do files linked through others, even through
    files that were never listed. The listed file that arrived last is current (of several, the one with the greatest
    path). The order in which files were loaded plays no part. Files in ``held_back`` are left out, but still link others.
    """
    links = files.filter("resend_of IS NOT NULL").select(F.col("feed_file").alias("a"), F.col("resend_of").alias("b"))
    linked = connected_components(links)
    placed = files.join(linked, files["feed_file"] == linked["node"], "left").select(
        "feed_file", "received_at", F.coalesce("component", "feed_file").alias("delivery")
    )
    if held_back is not None:
        placed = placed.join(held_back.select("feed_file"), "feed_file", "left_anti")
    latest = placed.groupBy("delivery").agg(F.max(F.struct("received_at", "feed_file"))["feed_file"].alias("current_file"))
    return placed.join(latest, "delivery").select("feed_file", "current_file")
