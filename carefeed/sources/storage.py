"""Staging and country table storage: Parquet folders or JDBC tables.

Both sinks append and never deduplicate or truncate. A Parquet folder is committed by Spark's output committer, so a failed
write leaves it unchanged; a JDBC append commits per partition and is
at-least-once under task retries.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carefeed.schema import COUNTRY_COLUMNS, COUNTRY_SCHEMA, DEFAULT_ROUTES, STAGING_SCHEMA
from carefeed.sources.tables import fresh_location

_SECRET_OPTIONS = {"password"}


def _masked(url: str) -> str:
    """A database URL without the passwords it may hold."""
    url = re.sub(r"(?i)(password|pwd)=[^;&]*", r"\1=***", url)
    return re.sub(r"//([^/:@]*):[^/]*@", r"//\1:***@", url)


@dataclass(frozen=True)
class Table:
    """Where one table lives.

    ``format`` is ``parquet`` (``path`` is a folder) or ``jdbc`` (``url`` and
    ``dbtable``). ``options`` are passed to the reader and writer (``user``,
    ``password``, ``fetchsize``, ``batchsize``, ``partitionColumn`` ...).
    ``seed_paths`` are read-only Parquet data the table starts with: reads
    see them, appends go to ``path`` only.
    """

    format: str
    path: str | None = None
    url: str | None = None
    dbtable: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    seed_paths: tuple[str, ...] = ()

    def __post_init__(self):
        if self.format not in ("parquet", "jdbc"):
            raise ValueError("format must be 'parquet' or 'jdbc'")
        if self.format == "parquet" and not self.path:
            raise ValueError("a parquet table needs a path")
        if self.format == "jdbc" and not self.url:
            raise ValueError("a jdbc table needs a url")

    def __repr__(self) -> str:
        shown = {k: ("***" if k in _SECRET_OPTIONS else v) for k, v in self.options.items()}
        where = self.path if self.format == "parquet" else f"{_masked(self.url)} {self.dbtable}"
        return f"Table({self.format}, {where}, options={shown})"

    def with_table(self, dbtable: str) -> "Table":
        return Table(self.format, self.path, self.url, dbtable, self.options, self.seed_paths)


def parquet_table(path: str, *seed_paths: str) -> Table:
    return Table("parquet", path=path, seed_paths=tuple(seed_paths))


# Concurrent connections a JDBC write opens unless ``numPartitions`` is given.
JDBC_WRITE_CONNECTIONS = "32"


def jdbc_table(url: str, dbtable: str | None = None, **options: str) -> Table:
    """A JDBC table; writes are batched and use at most 32 connections by default."""
    merged = {"numPartitions": JDBC_WRITE_CONNECTIONS, "batchsize": "1000", **options}
    return Table("jdbc", url=url, dbtable=dbtable, options=merged)


def _jdbc_reader(spark: SparkSession, table: Table, dbtable: str):
    return spark.read.format("jdbc").options(**dict(table.options)).option("url", table.url).option(
        "dbtable", dbtable
    )


def _existing_parquet(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for p in paths:
        jp = jvm.org.apache.hadoop.fs.Path(p)
        if jp.getFileSystem(conf).exists(jp):
            found.append(p)
    return found


def read_parquet(spark: SparkSession, schema: T.StructType, paths: Iterable[str]) -> DataFrame:
    """Read Parquet paths with a declared schema; absent paths read as empty."""
    present = _existing_parquet(spark, paths)
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*present)


def read_staging(spark: SparkSession, staging: Table) -> DataFrame:
    """Every staging row, the ten columns with their declared types."""
    if staging.format == "parquet":
        return read_parquet(spark, STAGING_SCHEMA, (staging.path, *staging.seed_paths))
    df = _jdbc_reader(spark, staging, staging.dbtable or "customer_staging_ab").load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA.fields])


def _write_jdbc(df: DataFrame, table: Table, dbtable: str | None, mode: str) -> None:
    """Write rows to a database table.

    The rows are dealt to the connections first: otherwise Spark would run all
    the work that makes them in as few tasks as there are connections.
    """
    connections = int(table.options.get("numPartitions", JDBC_WRITE_CONNECTIONS))
    writer = df.repartition(connections).write.format("jdbc").options(**dict(table.options))
    writer.option("url", table.url).option("dbtable", dbtable).mode(mode).save()


def append(df: DataFrame, table: Table) -> None:
    """Append ``df`` to ``table``; never overwrite or deduplicate."""
    if table.format == "parquet":
        df.write.mode("append").parquet(table.path)
    else:
        _write_jdbc(df, table, table.dbtable, "append")


def write_staging(df: DataFrame, staging: Table) -> None:
    """Append the ten staging columns of ``df`` to the staging table."""
    append(df.select(*[f.name for f in STAGING_SCHEMA.fields]), staging)


ROUTED_READ_SCHEMA = T.StructType(list(COUNTRY_SCHEMA.fields) + [T.StructField("target_table", T.StringType(), True)])


_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_file_per_table(spark: SparkSession, tables: int) -> Iterator[None]:
    """Let the tasks of a partitioned write keep a file open for each of ``tables`` tables.

    With one open file at a time, Spark sorts all rows of a task by table first, in memory that grows with
    the task's input. Rows of tables beyond that number are still sorted.
    """
    before = spark.conf.get(_OPEN_FILES, None)
    # Spark starts to sort as soon as the limit is reached, not when it is passed.
    spark.conf.set(_OPEN_FILES, str(max(tables + 1, int(before or 0))))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OPEN_FILES)
        else:
            spark.conf.set(_OPEN_FILES, before)


def write_country_tables(
    rows: DataFrame,
    target: Table,
    routes: Mapping[str, str] = DEFAULT_ROUTES,
    mode: str = "append",
    load_id: str | None = None,
) -> None:
    """Write routed rows (``target_table`` + twelve columns) to their tables.

    Parquet: one write into ``target.path`` partitioned by ``target_table``
    (one sub-folder per table, partition pruning for readers) and, below it, by
    load. Every write is a new load unless ``load_id`` names one: rows written
    again under the same id replace that load's rows and no others. JDBC: the rows
    are persisted once and appended to each routed table in turn; a row for a
    table that ``routes`` does not name fails the write before it begins.
    """
    if target.format == "parquet":
        loaded = rows.select(*COUNTRY_COLUMNS, "target_table", F.lit(f"load-{load_id or uuid.uuid4().hex}").alias("load_id"))
        writer = loaded.write.mode(mode if load_id is None else "overwrite").partitionBy("target_table", "load_id")
        with open_file_per_table(rows.sparkSession, len(set(routes.values()))):
            writer.option("partitionOverwriteMode", "dynamic").parquet(target.path)
        return
    if load_id is not None:
        raise ValueError("a database table cannot replace the rows of one load")
    cached = rows.persist(StorageLevel.MEMORY_AND_DISK)
    tables = sorted(set(routes.values()))
    try:
        unknown = cached.filter(F.coalesce(~F.col("target_table").isin(tables), F.lit(True))).select("target_table").first()
        if unknown is not None:
            raise ValueError(f"no route leads to the target table {unknown[0]}")
        for name in tables:
            part = cached.filter(F.col("target_table") == name).select(*COUNTRY_COLUMNS)
            _write_jdbc(part, target, name, mode)
    finally:
        cached.unpersist()


def read_country_tables(
    spark: SparkSession, target: Table, routes: Mapping[str, str] = DEFAULT_ROUTES
) -> DataFrame:
    """Rows of the country tables with ``target_table`` first."""
    order = ["target_table", *COUNTRY_COLUMNS]
    if target.format == "parquet":
        return read_parquet(spark, ROUTED_READ_SCHEMA, (target.path, *target.seed_paths)).select(*order)
    parts = []
    for name in sorted(set(routes.values())):
        df = _jdbc_reader(spark, target, name).load()
        parts.append(
            df.select(
                F.lit(name).alias("target_table"),
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in COUNTRY_SCHEMA.fields],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*order)


def _hidden_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Files among ``paths``, or directly in their folders, that Spark's readers skip."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        for status in fs.globStatus(p) or []:
            for file in fs.listStatus(status.getPath()) if status.isDirectory() else [status]:
                name = file.getPath().getName()
                if file.isFile() and name[0] in "_." and name != "_SUCCESS" and not name.endswith(".crc"):
                    found.append(file.getPath().toString())
    return found


def read_feed_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Feed files as lines: ``feed_file`` (the file's path) and ``value``.

    Text source: one row per line, globs and compressed files by extension;
    no CSV parsing, so quotes are data and no field becomes NULL. Spark's readers
    skip files whose names start with ``_`` or ``.``; such a file is an error here.
    """
    paths = [path] if isinstance(path, str) else list(path)
    hidden = _hidden_files(spark, paths)
    if hidden:
        raise ValueError(f"feed files that Spark would skip, rename them: {hidden[:5]}")
    df = spark.read.format("text").load(paths)
    # The metadata path is URL-encoded; decoded it equals ``qualified_path``.
    return df.select(F.url_decode(F.col("_metadata.file_path")).alias("feed_file"), F.col("value"))


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme and authority, as readers report it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def visible_name(path: Column) -> Column:
    """``path`` as a file name that Spark's readers do not skip; ``url_decode`` turns it back.

    They skip names that start with ``_`` or ``.``, and take ``=`` in a folder's name for a column.
    """
    name = F.replace(F.url_encode(path), F.lit("%2F"), F.lit("/"))
    return F.regexp_replace(F.regexp_replace(name, "(^|/)_", "$1%5F"), "(^|/)[.]", "$1%2E")


def read_landed_text(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files that lie in ``folder`` under the ``visible_name`` of their path.

    ``feed_file`` is that path, ``value`` the line without its end: LF, CRLF or CR. Files ending in ``.gz`` or ``.bz2``
    are unpacked, a byte order mark is no text, and an empty file has no lines. ``block`` is where the piece of
    the file that held the line begins, and ``place`` rises with the lines of a piece.
    """
    root = qualified_path(spark, folder)
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    below = F.substr(F.url_decode("_metadata.file_path"), F.lit(len(root) + 2))
    return lines.select(
        F.url_decode(below).alias("feed_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )


def read_numbered_text(spark: SparkSession, folder: str) -> DataFrame:
    """``feed_file``, ``line_no`` and ``value`` of all lines of ``read_landed_text``, numbered from 1 in each file.

    Spark reads a large file in pieces, each in order. The lines are stored once with their places in the pieces;
    the pieces before a line's own then give its number, so no file has to be read by a single task.
    """
    location = fresh_location(spark, "numbered-text")
    lines = read_landed_text(spark, folder)
    lines.write.parquet(location)
    lines = spark.read.schema(lines.schema).parquet(location)
    pieces = lines.groupBy("feed_file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("feed_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select("feed_file", "block", (earlier - F.col("first") + 1).alias("shift"))
    return lines.join(pieces, ["feed_file", "block"]).select("feed_file", (F.col("place") + F.col("shift")).alias("line_no"), "value")
