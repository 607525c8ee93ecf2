"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns node and component.

    `edges` has the long columns a and b; their direction, repeated edges and
    loops do not matter, and nulls are left out. Nodes without an edge have no row.

    Edges are turned round until each node hangs on the smallest of its
    component: first larger neighbours move to a node's smallest neighbour, then
    smaller ones do. That takes a number of rounds that grows with the logarithm
    of the number of nodes. A node's neighbours are never gathered, so that a
    node may have any number of them.
    """
    edges = edges.where("a is not null and b is not null").select("a", "b")
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = edges.where("a != b")
    before = None
    while True:
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = stored(small.distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(edges, nodes.node == edges.a, "left").select("node", F.coalesce("b", "node").alias("component"))
