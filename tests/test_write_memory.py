"""Memory of the tasks that write country tables, read from the event log of a session of its own."""

import json
import os
import subprocess
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

JOB = """
import sys
from pyspark.sql import SparkSession
from carefeed.schema import COUNTRY_SCHEMA, DEFAULT_ROUTES
from carefeed.sources import catalog, storage

way, folder = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[1]")
    .config("spark.ui.enabled", "false")
    .config("spark.eventLog.enabled", "true")
    .config("spark.eventLog.dir", f"file://{folder}/events")
    .config("spark.eventLog.compress", "false")
    .config("spark.eventLog.rolling.enabled", "false")
    .config("spark.shuffle.spill.numElementsForceSpillThreshold", "100")
    .config("spark.sql.warehouse.dir", f"{folder}/warehouse")
    .getOrCreate()
)
names = sorted(set(DEFAULT_ROUTES.values()))
table = f"element_at(array({', '.join(map(repr, names))}), cast(id % {len(names)} as int) + 1) AS target_table"
columns = [f"cast(null as {f.dataType.simpleString()}) AS {f.name}" for f in COUNTRY_SCHEMA.fields]
rows = spark.range(0, 3000, 1, 1).selectExpr(table, *columns)
if way == "append":
    target = storage.parquet_table(f"{folder}/countries")
    storage.write_country_tables(rows, target)
    stored = storage.read_country_tables(spark, target)
else:
    tables = {name: name for name in names}
    catalog.replace_country_tables(rows, tables, f"{folder}/countries")
    stored = catalog.read_country_tables(spark, tables)
assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
assert {r["target_table"]: r["count"] for r in stored.groupBy("target_table").count().collect()} == dict.fromkeys(names, 1000)
spark.stop()
"""


@pytest.mark.parametrize("way", ["append", "replace"])
def test_country_tables_are_written_without_sorting_a_task(workdir, way):
    os.mkdir(f"{workdir}/events")
    subprocess.run([sys.executable, "-c", JOB, way, workdir], cwd=ROOT, check=True, timeout=300)
    (log,) = os.listdir(f"{workdir}/events")
    with open(f"{workdir}/events/{log}") as f:
        events = [json.loads(line) for line in f]
    written = [e["Task Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
    written = [m for m in written if m["Output Metrics"]["Records Written"]]
    assert sum(m["Output Metrics"]["Records Written"] for m in written) == 3000
    # The session spills every 100 rows, so a sort shows here even where Spark does not report its memory.
    assert max(m["Memory Bytes Spilled"] for m in written) == 0
    assert max(m["Peak Execution Memory"] for m in written) == 0
