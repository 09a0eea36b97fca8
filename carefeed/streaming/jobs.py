"""The streaming jobs: stage arriving files, count them, watch their quality,
and keep each customer's latest record."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carefeed.operators import ingest
from carefeed.schema import COMPAT, STAGING_COLUMNS, struct_of
from carefeed.streaming.arrivals import LineSource, batch_output, read_batches, run_stream

# A file is in time for its business date until midnight UTC starting
# feed_date + 8 days; later files are left out of the daily counts.
LATE_AFTER_DAYS = 8
_MICROS_PER_DAY = 86_400_000_000


def _batch_lines(batch: DataFrame, lines_of: LineSource) -> DataFrame:
    """The lines of a micro-batch's files with their site, business date and arrival."""
    return lines_of(batch).join(batch.select("feed_file", "site_code", "feed_date", "received_at"), "feed_file")


STAGED_STREAM_SCHEMA = T.StructType(
    list(struct_of("line_id", "feed_file", *STAGING_COLUMNS).fields) + [T.StructField("batch_id", T.LongType(), True)]
)


def stage_arrivals(
    manifests: DataFrame, lines_of: LineSource, out: str, checkpoint: str, mode: str = COMPAT, until_caught_up: bool = True
) -> StreamingQuery:
    """Stage each arriving file's detail records once; quarantine its rejects.

    Writes ``out/staging`` and ``out/quarantine``, one folder per batch.
    Late files are staged like any other; a resent file is a new file.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lines = lines_of(batch)
        # Two sinks read the batch: parse it once and keep it for both.
        classified = ingest.classify_lines(lines, mode).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            o = F.col("outcome")
            batch_output(
                classified.filter(o == ingest.OK).select("line_id", "feed_file", *STAGING_COLUMNS), f"{out}/staging", batch_id
            )
            batch_output(
                classified.filter(ingest.is_rejected(o)).select("line_id", "feed_file", "value", o.alias("reject_reason")),
                f"{out}/quarantine",
                batch_id,
            )
        finally:
            classified.unpersist()

    return run_stream(manifests, per_batch, checkpoint, until_caught_up)


def staged_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, STAGED_STREAM_SCHEMA, f"{out}/staging").select("line_id", "feed_file", *STAGING_COLUMNS)


def too_late(received_at, feed_date):
    limit = (F.unix_date(feed_date).cast("long") + LATE_AFTER_DAYS) * _MICROS_PER_DAY
    return F.unix_micros(received_at) >= limit


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


DAILY_SCHEMA = _fields(
    ("site_code", T.StringType()),
    ("feed_date", T.DateType()),
    ("files", T.LongType()),
    ("staged_lines", T.LongType()),
    ("batch_id", T.LongType()),
)
LATE_SCHEMA = _fields(
    ("feed_file", T.StringType()),
    ("site_code", T.StringType()),
    ("feed_date", T.DateType()),
    ("received_at", T.TimestampType()),
    ("batch_id", T.LongType()),
)


def count_daily(
    manifests: DataFrame, lines_of: LineSource, out: str, checkpoint: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Per batch: in-time files and their staged lines per site and business
    date (``out/daily``), and the too-late files (``out/late``).

    Lateness is judged per file against its own arrival time, so the result
    does not depend on how files fall into batches.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        late = too_late(F.col("received_at"), F.col("feed_date"))
        batch_output(batch.filter(late).select("feed_file", "site_code", "feed_date", "received_at"), f"{out}/late", batch_id)
        in_time = batch.filter(~late)
        files = in_time.groupBy("site_code", "feed_date").agg(F.count(F.lit(1)).alias("files"))
        classified = ingest.classify_lines(_batch_lines(in_time, lines_of), COMPAT)
        staged = classified.groupBy("site_code", "feed_date").agg(F.count_if(F.col("outcome") == ingest.OK).alias("staged_lines"))
        partial = files.join(staged, ["site_code", "feed_date"], "left").select(
            "site_code", "feed_date", "files", F.coalesce("staged_lines", F.lit(0)).cast("long").alias("staged_lines")
        )
        batch_output(partial, f"{out}/daily", batch_id)

    return run_stream(manifests, per_batch, checkpoint, until_caught_up)


def daily_counts(spark: SparkSession, out: str) -> DataFrame:
    partials = read_batches(spark, DAILY_SCHEMA, f"{out}/daily")
    return partials.groupBy("site_code", "feed_date").agg(
        F.sum("files").cast("long").alias("files"), F.sum("staged_lines").cast("long").alias("staged_lines")
    )


def late_arrivals(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, LATE_SCHEMA, f"{out}/late").drop("batch_id")


MONITOR_SCHEMA = _fields(
    ("site_code", T.StringType()),
    ("window_start", T.TimestampType()),
    ("staged_lines", T.LongType()),
    ("skipped_lines", T.LongType()),
    ("rejected_lines", T.LongType()),
    ("batch_id", T.LongType()),
)


def monitor_quality(
    manifests: DataFrame, lines_of: LineSource, out: str, checkpoint: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Per batch: staged, skipped and rejected lines per site and UTC arrival
    hour (``out/monitor``). Nothing is dropped for lateness."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lines = _batch_lines(batch, lines_of)
        o = F.col("outcome")
        classified = ingest.classify_lines(lines, COMPAT)
        # Tumbling one-hour event-time windows; they align to the epoch, so to UTC hours.
        hour = F.window("received_at", "1 hour")["start"]
        partial = classified.groupBy("site_code", hour.alias("window_start")).agg(
            F.count_if(o == ingest.OK).alias("staged_lines"),
            F.count_if(o == ingest.SKIP).alias("skipped_lines"),
            F.count_if(ingest.is_rejected(o)).alias("rejected_lines"),
        )
        batch_output(partial, f"{out}/monitor", batch_id)

    return run_stream(manifests, per_batch, checkpoint, until_caught_up)


def quality_by_hour(spark: SparkSession, out: str) -> DataFrame:
    partials = read_batches(spark, MONITOR_SCHEMA, f"{out}/monitor")
    return partials.groupBy("site_code", "window_start").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("staged_lines", "skipped_lines", "rejected_lines")]
    )


_STATE_FIELDS = ["received_at", "feed_file", "line_no", "line_id", *[c for c in STAGING_COLUMNS if c != "customer_id"]]
STATE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), True),
        T.StructField(
            "last",
            T.StructType(
                [
                    T.StructField("received_at", T.TimestampType(), True),
                    T.StructField("feed_file", T.StringType(), True),
                    T.StructField("line_no", T.IntegerType(), True),
                    T.StructField("line_id", T.LongType(), True),
                    *[f for f in struct_of(*[c for c in STAGING_COLUMNS if c != "customer_id"]).fields],
                ]
            ),
            True,
        ),
        T.StructField("updates", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)


def track_customers(
    manifests: DataFrame, lines_of: LineSource, out: str, checkpoint: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Per batch: each customer's last staged line in arrival order (file
    ``received_at``, then path, then line number) and its number of staged
    lines (``out/changes``). The order is part of the state, so folding the
    batches in any order gives the same current state."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lines = _batch_lines(batch, lines_of)
        staged = ingest.parse_lines(lines, COMPAT, keep=("line_id", "feed_file", "line_no", "received_at"))
        change = staged.groupBy("customer_id").agg(
            F.max(F.struct(*[F.col(c) for c in _STATE_FIELDS])).alias("last"), F.count(F.lit(1)).alias("updates")
        )
        batch_output(change, f"{out}/changes", batch_id)

    return run_stream(manifests, per_batch, checkpoint, until_caught_up)


def current_customers(spark: SparkSession, out: str) -> DataFrame:
    """Fold the per-batch changes into one current row per customer id."""
    changes = read_batches(spark, STATE_SCHEMA, f"{out}/changes")
    state = changes.groupBy("customer_id").agg(F.max("last").alias("last"), F.sum("updates").cast("long").alias("updates"))
    cols = ["line_id", "feed_file", *[c for c in STAGING_COLUMNS if c != "customer_id"]]
    return state.select("customer_id", *[F.col("last")[c].alias(c) for c in cols], "updates")


def write_current_customers(spark: SparkSession, out: str, table_path: str) -> DataFrame:
    """Materialise the current state as a new table at ``table_path`` and return it."""
    current_customers(spark, out).write.parquet(table_path)
    return spark.read.parquet(table_path)
