"""Connected components of an undirected graph by randomised contraction.

Each round every node moves to the neighbour (or itself) that comes first in an
order, and edges are rewritten to where their ends moved. The order is drawn anew in
every other round; the natural one between them settles stars at once.
The expected number of nodes left falls by a constant factor, so a few dozen rounds
settle billions of nodes, long chains included (Bögeholz, Brand and Todor, 2020).
Edges that became loops or duplicates are dropped, so later rounds are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefeed.sources.tables import fresh_location


def _saved(df: DataFrame) -> DataFrame:
    path = fresh_location(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of ``edges`` (columns ``a``, ``b``).

    Edges with a null end are ignored; a loop makes its node a component.
    Each round is written to the shared work folder, so lost executors cost one round.
    """
    edges = edges.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = _saved(labels.withColumn("label", F.col("node")))
    edges = _saved(edges.filter("a <> b").distinct())
    seed = 0
    while not edges.isEmpty():
        seed += 1

        def drawn(node: str, seed: int = seed):
            draw = F.lit(0) if seed % 2 else F.xxhash64(F.lit(seed), node)
            return F.struct(draw.cast("long").alias("draw"), F.col(node).alias("to"))

        ends = edges.union(edges.select("b", "a"))
        moves = ends.groupBy("a").agg(F.min(drawn("b")).alias("first"))
        moves = _saved(moves.select(F.col("a").alias("from"), F.least("first", drawn("a"))["to"].alias("to")))
        ahead, behind = moves.toDF("a", "to_a"), moves.toDF("b", "to_b")
        edges = edges.join(ahead, "a").join(behind, "b").filter("to_a <> to_b")
        edges = _saved(edges.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        moved = labels.join(moves, labels["label"] == moves["from"], "left")
        labels = _saved(moved.select("node", F.coalesce("to", "label").alias("label")))
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
