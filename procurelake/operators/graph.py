"""Connected components of a large undirected graph, as DataFrame joins.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round is
one aggregation and one join over the edge list; the number of rounds grows
with the logarithm of the component size, not with its diameter.  Every
round's edges are checkpointed, so the plan stays short and a lost executor
only repeats the current round.  A node with very many neighbours costs a
map-side minimum and a skew-split join, never one task holding its list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    out = (both.where(F.col("v") > F.col("u")).join(m, "u")
           .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from the larger to the smaller node.
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = directed.groupBy("u").agg(F.min("v").alias("m"))
    to_min = directed.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_link = m.select(F.col("u"), F.col("m").alias("v"))
    out = to_min.unionByName(self_link)
    return out.where(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and sum of row hashes; equal for equal edge sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node that has an edge to the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` (comparable, non-NULL ids).
    Returns (node, component); isolated nodes are the caller's to add.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    cur = (edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
           .where(F.col("u") != F.col("v"))
           .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
           .distinct().checkpoint())
    before = _fingerprint(cur)
    while True:
        cur = _small_star(_large_star(cur)).checkpoint()
        after = _fingerprint(cur)
        if after == before:        # a round that changes nothing is the last
            break
        before = after
    # At convergence every edge points from a node to its component's minimum.
    labels = cur.groupBy("u").agg(F.min("v").alias("component"))
    roots = labels.select(F.col("component").alias("u")).distinct().withColumn(
        "component", F.col("u"))
    return labels.unionByName(roots).distinct().withColumnRenamed("u", "node")
