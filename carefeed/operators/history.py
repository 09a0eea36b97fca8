"""How customers' records changed over time, as the delivered files tell it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carefeed.functions import route_for
from carefeed.operators import ingest
from carefeed.schema import COMPAT, DEFAULT_ROUTES, STAGING_COLUMNS

#: What makes up a customer's state; a new consultation date alone is no new version.
STATE_COLUMNS = tuple(c for c in STAGING_COLUMNS if c not in ("customer_id", "last_consulted_date"))


def customer_versions(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The versions of every customer's record: ``customer_id``, ``valid_from``, ``valid_to`` and the state.

    The last line to arrive for a business date gives the state of that day. Equal states on successive
    days are one version, which lasts until the day before the next one, or has no end (null). Lines of files that
    ``files`` does not list are left out.

    However many lines an id has, one aggregate leaves a row for each of its days, so the
    order of an id's days is found in a group that grows with the calendar and not with the data.
    """
    rows = ingest.parse_lines(lines, COMPAT, keep=("feed_file", "line_no", "line_id"))
    rows = rows.join(files.select("feed_file", "feed_date", "received_at"), "feed_file")
    arrival = F.struct("received_at", "feed_file", "line_no", "line_id")
    days = rows.groupBy("customer_id", "feed_date").agg(F.max_by(F.struct(*STATE_COLUMNS), arrival).alias("state"))
    in_order = Window.partitionBy("customer_id").orderBy("feed_date")
    changed = days.withColumn("before", F.lag("state").over(in_order)).filter(~F.col("before").eqNullSafe(F.col("state")))
    ended = F.date_sub(F.lead("feed_date").over(in_order), 1)
    return changed.select("customer_id", F.col("feed_date").alias("valid_from"), ended.alias("valid_to"), "state.*")


def _month(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def month_end_counts(versions: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers of each country table at every month's end up to ``as_of``, and how many joined and left since the last.

    Columns: ``month_end``, ``target_table``, ``customers``, ``active``, ``joined``, ``left_table``. A table has rows
    from its first customer on, and none for months in which it was and stayed empty.

    A version counts once where it begins and once where it ends, and running totals do the rest, so the
    work does not grow with the number of months a version lasts.
    """
    last = as_of.year * 12 + as_of.month - 1 - ((as_of + dt.timedelta(days=1)).month == as_of.month)
    whole = F.col("valid_to") == F.last_day("valid_to")
    until = F.least(F.coalesce(_month(F.col("valid_to")) - F.when(whole, 0).otherwise(1), F.lit(last)), F.lit(last))
    held = versions.select(
        "customer_id",
        route_for(F.col("country"), DEFAULT_ROUTES).alias("target"),
        F.col("is_active").cast("long").alias("active"),
        _month(F.col("valid_from")).alias("month"),
        until.alias("until"),
    ).filter("month <= until")
    # Versions that cover a month's end follow each other without gaps, so the one before held until then.
    in_order = Window.partitionBy("customer_id").orderBy("month")
    held = held.withColumn("before", F.lag(F.struct("target", "active")).over(in_order))
    moved = ~F.col("target").eqNullSafe(F.col("before.target"))
    one, none = moved.cast("long"), F.lit(0).cast("long")

    def event(target: str, joined: Column, gone: Column, active: Column) -> Column:
        return F.struct(F.col(target).alias("target"), joined.alias("joined"), gone.alias("gone"), active.alias("active"))

    both = F.array(event("target", one, none, F.col("active")), event("before.target", none, one, -F.col("before.active")))
    events = held.select("month", F.explode(both).alias("event"))
    changes = events.select("month", "event.*").filter("target IS NOT NULL").groupBy("target", "month")
    changes = changes.agg(*[F.sum(c).alias(c) for c in ("joined", "gone", "active")])
    by_month = Window.partitionBy("target").orderBy("month")
    totals = changes.select(
        "*",
        F.sum(F.col("joined") - F.col("gone")).over(by_month).alias("customers"),
        F.sum("active").over(by_month).alias("active_now"),
        F.coalesce(F.lead("month").over(by_month) - 1, F.lit(last)).alias("until"),
    )
    filled = totals.select("*", F.posexplode(F.sequence("month", "until")).alias("later", "at"))
    first = F.col("later") == 0
    return filled.filter("customers > 0 OR later = 0 AND gone > 0").select(
        F.last_day(F.make_date((F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1))).alias("month_end"),
        F.col("target").alias("target_table"),
        "customers",
        F.col("active_now").alias("active"),
        F.when(first, F.col("joined")).otherwise(0).alias("joined"),
        F.when(first, F.col("gone")).otherwise(0).alias("left_table"),
    )
