"""Loads that can be stopped and rerun without losing or repeating rows.

``load_new_files`` stages feed files not yet recorded in a ledger. Each
commit writes a batch folder of staged rows first and then the ledger rows
naming its files and batch; readers only see batches the ledger names, so a
file's rows and its record become visible together. A stop between the two
leaves an unnamed folder that no reader sees, and the rerun stages those
files again under a new batch.

``load_new_staging_rows`` loads staging rows into the country tables once
each, however often it runs: it is a Structured Streaming query over the
staging folder with an ``availableNow`` trigger, so the file source's
checkpoint remembers which staging files were already loaded. A batch that a
stop cut short is written again under the same load id and replaces itself.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carefeed.operators import records
from carefeed.plans import jobs
from carefeed.schema import COMPAT, DEFAULT_ROUTES, STAGING_COLUMNS, STAGING_SCHEMA, struct_of
from carefeed.sources.storage import Table, parquet_table, qualified_path, read_parquet, write_country_tables
from carefeed.sources.tables import work_root

LEDGER_SCHEMA = T.StructType(
    [T.StructField("feed_file", T.StringType(), True), T.StructField("batch_id", T.StringType(), True)]
)
STAGED_FILE_SCHEMA = T.StructType(
    list(struct_of("line_id", "feed_file", *STAGING_COLUMNS).fields) + [T.StructField("batch_id", T.StringType(), True)]
)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, LEDGER_SCHEMA, [f"{root}/ledger"])


def committed_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows of committed batches only: line_id, feed_file and the ten columns.

    The batch folders are partitioned by ``batch_id``; the semi-join with the
    ledger's files and batches lets dynamic partition pruning skip folders of
    batches that never committed.
    """
    staged = read_parquet(spark, STAGED_FILE_SCHEMA, [f"{root}/batches"])
    committed = _ledger(spark, root).select("batch_id", "feed_file").distinct()
    return staged.join(committed, ["batch_id", "feed_file"], "left_semi").select("line_id", "feed_file", *STAGING_COLUMNS)


def load_new_files(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    root: str,
    mode: str = COMPAT,
    commits: int = 1,
    stop_after: int | None = None,
    on_commit: Callable[[int], None] | None = None,
) -> int:
    """Stage every file of ``files`` the ledger under ``root`` does not name.

    Pending files are split by a hash of their path into ``commits`` groups,
    each staged and recorded as one commit. One commit reads the lines once;
    more commits keep finer progress across stops at the cost of one scan
    of the lines per commit. ``stop_after`` ends the run after that many
    commits (a planned stop). Returns the commits made.
    """
    work_root(spark)
    pending = files.select("feed_file").join(_ledger(spark, root).select("feed_file"), "feed_file", "left_anti")
    pending = pending.withColumn("_group", F.pmod(F.xxhash64("feed_file"), F.lit(commits))).checkpoint(eager=True)
    made = 0
    for group in range(commits):
        if stop_after is not None and made >= stop_after:
            break
        chosen = pending.filter(F.col("_group") == group).select("feed_file")
        if chosen.isEmpty():
            continue
        batch = uuid.uuid4().hex
        chunk = lines.join(chosen, "feed_file", "left_semi")
        jobs.load_staging(
            chunk,
            parquet_table(f"{root}/batches/batch_id={batch}"),
            parquet_table(f"{root}/quarantine/batch_id={batch}"),
            mode,
            "skip",
            keep=("line_id", "feed_file"),
        )
        chosen.withColumn("batch_id", F.lit(batch)).write.mode("append").parquet(f"{root}/ledger")
        made += 1
        if on_commit is not None:
            on_commit(made)
    return made


def load_new_staging_rows(
    spark: SparkSession,
    staging_path: str,
    target: Table,
    checkpoint: str,
    as_of=None,
    mode: str = COMPAT,
    routes: Mapping[str, str] = DEFAULT_ROUTES,
) -> None:
    """Enrich, route and append staging rows not loaded by an earlier run.

    Runs until the staging files present now are consumed, then stops.
    ``target`` is a Parquet table that other loads may append to as well.
    """
    as_of = jobs.resolve_as_of(as_of)
    if not _is_dir(spark, staging_path):
        # The file source lists a folder or a glob; a one-character class
        # makes a glob that matches exactly this one file.
        staging_path = f"{staging_path[:-1]}[{staging_path[-1]}]"
    stream = spark.readStream.schema(STAGING_SCHEMA).parquet(staging_path)
    source = hashlib.md5(qualified_path(spark, checkpoint).encode()).hexdigest()

    def load(batch: DataFrame, number: int) -> None:
        rows = records.country_rows(batch, as_of, mode, routes)
        write_country_tables(rows, target, routes, load_id=f"{source}-{number}")

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
