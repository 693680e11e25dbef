"""Connected components of an undirected graph, with DataFrames only.

The alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), converge in O(log^2 n)
rounds however long the paths are.  Each round is a few aggregations and
joins on node ids; the per-node minimum is an ordinary aggregate, combined
map-side, so a node with a huge number of neighbours is never gathered into
one task.  Edges are checkpointed every round to cut the growing lineage.

Edges are kept once, as ``(hi, lo)`` with ``hi > lo``.  When the rounds stop
changing the edge set every component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import shared_dir


def _normalize(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
            .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    # m(x) = min(x, its smaller neighbours); each larger neighbour of x is
    # re-linked to m(x).
    mins = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))
    linked = edges.join(mins, edges["lo"] == mins["node"], "left")
    return linked.select("hi", F.coalesce("m", "lo").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # m(x) = x's smallest neighbour below it; x and all its smaller
    # neighbours are linked to m(x).
    mins = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))
    linked = edges.join(mins, edges["hi"] == mins["node"])
    to_min = linked.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), "m")
    centre = mins.select(F.col("node").alias("hi"), "m")
    return to_min.unionByName(centre).select("hi", F.col("m").alias("lo")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.bit_xor(F.xxhash64("hi", "lo")).alias("h1"),
                    F.sum(F.hash("lo", "hi").cast("bigint")).alias("h2")).first()
    return (row["n"], row["h1"], row["h2"])


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge; component = smallest node.

    Node ids may be of any orderable type.  Nodes without edges are not in
    the result; callers add them as their own components.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    current = _normalize(edges, src, dst).checkpoint()
    before = _fingerprint(current)
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    members = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    centres = current.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return members.unionByName(centres).distinct()
