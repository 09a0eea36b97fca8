"""Continuous ingest of arriving feed files with Structured Streaming.

The stream is the file manifest: each arriving feed file is announced by a
manifest row (``feed_file``, ``site_code``, ``feed_date``, ``received_at``)
landing as a small Parquet file in a landing folder. A query reads that
folder with the file source, whose checkpoint records which manifest files
each micro-batch consumed, and processes every micro-batch with
``foreachBatch``:

* the batch's file paths (bounded by ``max_files_per_trigger``) select
  the lines of exactly those files, so a batch reads its own files and
  nothing else;
* every output of batch ``N`` is written to a new folder
  ``.../batch_id=N/attempt=<id>``; nothing is ever deleted. A batch
  replayed after a failure covers the same files (the checkpoint's offset
  log fixes them), so all attempts of a batch hold the same rows, and
  readers keep one attempt per batch. Together with the checkpoint this
  gives exactly-once results across stops and restarts.

Results that span batches (counts per site and day, latest state per
customer) are folded from the per-batch outputs, which combine associatively.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carefeed.schema import FEED_FILE_SCHEMA, FEED_LINE_SCHEMA
from carefeed.sources.storage import qualified_path, read_feed_text, read_parquet

#: Gives the lines of the files that a micro-batch of manifest rows names.
LineSource = Callable[[DataFrame], DataFrame]


def manifest_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Manifest rows as they land, oldest landing file first."""
    return (
        spark.readStream.schema(FEED_FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def table_lines(lines: DataFrame) -> LineSource:
    """Lines of the arrived files from a feed-line table, found by a join with their manifest rows."""

    def lines_of(batch: DataFrame) -> DataFrame:
        return lines.join(batch.select("feed_file"), "feed_file", "left_semi")

    return lines_of


def text_lines(spark: SparkSession) -> LineSource:
    """Lines of the arrived files read as text from their paths.

    A distributed text read does not number lines, so ``line_id`` and
    ``line_no`` are NULL; ``feed_file`` is the path as the manifest names it.
    Spark plans a read of files from a list of their paths, so this source, unlike
    a table, takes the paths of a micro-batch to the driver.
    """

    def lines_of(batch: DataFrame) -> DataFrame:
        paths = [r["feed_file"] for r in batch.select("feed_file").distinct().collect()]
        if not paths:
            return spark.createDataFrame([], FEED_LINE_SCHEMA)
        # The reader reports qualified paths; map them back to the manifest's.
        named = spark.createDataFrame([(qualified_path(spark, p), p) for p in paths], "_read string, feed_file string")
        read = read_feed_text(spark, paths).withColumnRenamed("feed_file", "_read")
        joined = read.join(named, "_read")
        return joined.select(
            F.lit(None).cast("long").alias("line_id"),
            "feed_file",
            F.lit(None).cast("int").alias("line_no"),
            "value",
        )

    return lines_of


def batch_output(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one attempt of one batch's output into a folder of its own."""
    df.write.parquet(f"{folder}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, schema: T.StructType, folder: str) -> DataFrame:
    """The rows of every batch, from one complete attempt each (the smallest id).

    An attempt is complete once its ``_SUCCESS`` file is there. ``batch_id`` stays
    as a column, ``attempt`` is dropped.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    attempts = sorted(status.getPath().getParent().toString() for status in fs.globStatus(pattern) or [])
    complete = {path.rpartition("/")[0]: path for path in reversed(attempts)}
    if not complete:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", folder).parquet(*complete.values())
    return rows.select(*[f.name for f in schema.fields])


def run_stream(
    manifests: DataFrame,
    per_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    until_caught_up: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start the manifest stream with ``per_batch`` as its batch function.

    ``until_caught_up`` processes what has landed and stops (an
    ``availableNow`` trigger); otherwise the query keeps running.
    """
    writer = manifests.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query
