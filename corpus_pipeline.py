"""From raw documents to shuffled training shards.

Each stage takes all documents its predecessor kept and is written as Parquet
before the next one reads it, so a failed run can go on from the last stage written.
Further columns of the documents are carried through unchanged, whatever their names;
only the last stage replaces columns named ``shard`` and ``slot``. No documents give none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefeed.llm import decontaminate, jobs, near_duplicates, sharding, toxicity
from carefeed.llm.frames import saved, table


#: The columns of documents that stages read.
READ = ("doc_id", "text", "source")


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with names for all other columns that no stage uses for its own results."""
    return docs.toDF(*[c if c in READ else f"_column_{i}" for i, c in enumerate(docs.columns)])


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, and only these, under their own names."""
    return rows.select(*_apart(docs).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents not graded as toxic by a model fitted to the labels.

    Null and empty texts stay, and so does everything if no label says toxic.
    """
    model = toxicity.fit_from_labels(docs, table(spark, tables_dir, "labels"))
    return _restored(toxicity.grade_documents(_apart(docs), model).filter("NOT toxic"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id.

    Null and empty texts are one class. Of repeated rows one stays.
    """
    return _restored(near_duplicates.near_duplicate_classes(_apart(docs)).filter("kept"), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    found = decontaminate.find_leaks(_apart(docs), table(spark, tables_dir, "benchmark"))
    return _restored(found.filter(F.size("leaks") == 0), docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the shares their sources are to have; one taken several times is repeated.

    A null source is one of its own. Texts without words have no size, so they may be taken or not.
    """
    mixed = jobs.mix_documents(_apart(docs)).filter("copies > 0")
    return _restored(mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))), docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its shard and slot in a reproducible shuffle."""
    return sharding.shard_rows(docs, jobs.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table of a folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
