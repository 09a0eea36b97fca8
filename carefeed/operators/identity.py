"""Customer ids that belong to one person: connected components of shared
(name, birth date) links.

No pairs are generated within a key: each id is linked to the smallest id that
carries the same (lower-cased name, dob), which joins the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefeed.operators import quality
from carefeed.operators.components import connected_components
from carefeed.schema import PLACEHOLDER_ID


def identity_links(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, memberships): the ids, and each id's distinct (name, dob) keys."""
    real_id = F.col("customer_id").isNotNull() & ~F.col("customer_id").isin("", PLACEHOLDER_ID)
    nodes = staging.filter(real_id).select("customer_id").distinct()
    usable = real_id & F.col("customer_name").isNotNull() & (F.col("customer_name") != "") & F.col("dob").isNotNull()
    members = staging.filter(usable).select("customer_id", F.lower("customer_name").alias("_name"), "dob").distinct()
    return nodes, members


def connected_ids(staging: DataFrame) -> DataFrame:
    """customer_id, cluster_id (smallest id of its component) and cluster_size."""
    nodes, members = identity_links(staging)
    first = members.groupBy("_name", "dob").agg(F.min("customer_id").alias("a"))
    links = members.join(first, ["_name", "dob"]).select("a", F.col("customer_id").alias("b"))
    clusters = connected_components(links)
    labels = nodes.join(clusters, nodes["customer_id"] == clusters["node"], "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("cluster_id")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


def cluster_conflicts(staging: DataFrame) -> DataFrame:
    """Ids used for more than one person, beside the cluster that they may hold together.

    Adds ``cluster_id``, ``cluster_size`` and ``shared_persons`` to the rows of ``customer_id_conflicts``: how many of
    the id's (name, birth date) pairs another id has too. An id with two or more may join ids that belong apart.
    Empty and placeholder ids are in no cluster.
    """
    _, members = identity_links(staging)
    shared = members.groupBy("_name", "dob").agg(F.count(F.lit(1)).alias("ids")).filter("ids > 1")
    counted = members.join(shared, ["_name", "dob"]).groupBy("customer_id").agg(F.count(F.lit(1)).alias("shared_persons"))
    found = quality.customer_id_conflicts(staging).join(connected_ids(staging), "customer_id", "left")
    return found.join(counted, "customer_id", "left").select(
        "customer_id", "variants", "rows", "cluster_id", "cluster_size", F.coalesce("shared_persons", F.lit(0)).alias("shared_persons")
    )
