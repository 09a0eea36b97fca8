"""Tables of Spark's catalog whose rows a job replaces.

Readers know a table by its name. New rows are written to a new folder, and the name is then pointed there. So a job
can read the table that it replaces, readers see the old rows or the new ones and never a mixture, and a job that fails
leaves the table as it was. The earlier folder stays, for a way back, until its owner removes it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carefeed.schema import COUNTRY_COLUMNS, COUNTRY_SCHEMA
from carefeed.sources.storage import open_file_per_table


def create_table(spark: SparkSession, name: str, location: str, schema: T.StructType) -> None:
    """Make ``name`` a table over the Parquet files of a folder, which may still be missing."""
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def point_to(spark: SparkSession, name: str, location: str) -> None:
    """Let the table ``name`` read another folder from now on."""
    quoted = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
    spark.catalog.refreshTable(name)


def replace_rows(name: str, rows: DataFrame, location: str) -> None:
    """Replace all rows of the table ``name``; ``rows`` may be read from it.

    ``location`` is a new folder. Columns that the table does not have are stored beside its own and stay unseen in it.
    """
    rows.write.parquet(location)
    point_to(rows.sparkSession, name, location)


def read_country_tables(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """The rows of all country tables; ``tables`` gives the catalog name of each ``target_table``."""
    parts = [spark.table(name).select(F.lit(target).alias("target_table"), *COUNTRY_COLUMNS) for target, name in tables.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def replace_country_tables(rows: DataFrame, tables: Mapping[str, str], location: str) -> None:
    """Replace the rows of every country table by those of ``rows`` that carry its ``target_table``.

    All rows are written at once, then the tables are pointed to their parts of ``location``, a new folder. Columns that
    the tables do not have stay unseen in them. A table that does not exist yet is created. Rows for a table that ``tables`` does not name fail the job before any table changes.
    """
    known = F.coalesce(F.col("target_table").isin(*tables), F.lit(False))
    wrong = F.raise_error(F.concat(F.lit("no country table for "), F.coalesce("target_table", F.lit("null"))))
    checked = rows.filter(F.when(known, True).otherwise(wrong.cast("boolean")))
    spark = rows.sparkSession
    with open_file_per_table(spark, len(tables)):
        checked.write.partitionBy("target_table").parquet(location)
    for target, name in tables.items():
        part = f"{location}/target_table={target}"
        if spark.catalog.tableExists(name):
            point_to(spark, name, part)
        else:
            create_table(spark, name, part, COUNTRY_SCHEMA)
