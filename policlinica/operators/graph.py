"""Connected components of a large graph, by alternating star contraction.

The large-star / small-star algorithm (Kiveris, Lattanzi, Mirrokni, Rastogi
and Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014)
rewires every edge towards the smallest node of its neighbourhood. Each step
is a group-by minimum and a join, so a node of huge degree is aggregated on
the map side instead of being collected in one task, and no step emits pairs
of neighbours. It converges in O(log^2 n) rounds; once every node points at one
node, which points at nothing, each component is a star around its minimum.

Lineage is cut after every round with a reliable ``checkpoint()`` into the
session's checkpoint directory, so a long run survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policlinica.operators.cache import stored


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(low, "src")
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from the larger to the smaller node.
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    low = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    to_min = oriented.join(low, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = low.select(F.col("src"), F.col("m").alias("dst"))
    return to_min.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node points at one node only, and none of those points on."""
    ends = edges.select("src", F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("dst").alias("src"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    nodes = ends.groupBy("src").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return nodes.where("out > 1 OR (out > 0 AND into > 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node that has an edge to the smallest node id of its component.

    ``edges`` has ``src`` and ``dst`` of one comparable type (usually
    ``bigint``). Returns ``node, component`` with one row per node; isolated
    nodes without edges are not listed, and callers add them with their own id.
    """
    # Every edge points from the larger to the smaller node, also before the first check.
    current = stored(edges.where(F.col("src") != F.col("dst"))
                     .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    while not _is_star_forest(current):
        current = stored(_small_star(_large_star(current)))
    members = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return members.unionByName(roots)
