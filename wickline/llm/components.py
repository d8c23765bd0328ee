"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import stage


def _all_direct(edges: DataFrame) -> bool:
    """True if every link (``u``, ``v``) leads straight to the smallest node that ``u`` can reach."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("below")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("below"))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("below").alias("below"))
    return nodes.filter("up > 1 or up = 1 and below = 1").agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: ``node``, ``component``.

    ``links`` has two columns of node numbers. In turns, every node's larger
    and then its smaller neighbours are linked to the least of them, until all
    links lead straight to the component's smallest node. The number of turns
    grows with the logarithm of the longest path, and links that are direct
    already take none. Each turn is stored in the shared folder, so a lost
    executor costs no more than that turn.
    """
    one, other = (F.col(name) for name in links.columns)
    edges = stage(
        links.select(F.greatest(one, other).alias("u"), F.least(one, other).alias("v")).filter("u <> v").distinct(),
        "links",
    )
    while not _all_direct(edges):
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = around.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        edges = stage(small.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
