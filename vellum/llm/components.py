"""Connected components of a graph by alternating stars.

Each pass points every node's neighbours at the smallest node among them, first
those above the node, then those below, until the edges form stars around the
smallest node of each component. All state stays in DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.storage import checkpoint


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, for every node of ``edges`` (a, b).

    Nodes are longs. Loops and repeated edges are allowed; a node whose only
    edge is a loop is left out. No edges give no rows.
    """
    edges = checkpoint(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = (both.join(_lowest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        low = _lowest(above)
        edges = checkpoint(above.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                           .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
