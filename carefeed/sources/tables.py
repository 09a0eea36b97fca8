"""Reading the input tables by name, and work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from carefeed.schema import TABLE_SCHEMAS


class TableSet:
    """The Parquet tables of one folder, ``<root>/<name>.parquet``.

    Tables with a known layout are read with their declared schema, never an
    inferred one, so ids stay text and dates stay dates.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = TABLE_SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write their tables and stream state under.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh temporary
    folder; a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/checkpoints")
        return root.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="carefeed-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def fresh_location(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return "/".join([work_root(spark), "carefeed", *parts, uuid.uuid4().hex])
