"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopsieve.llm.storage import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of `edges` (a, b): node and component, the smallest node it can reach.

    Each round joins every node to the neighbour with the least hash and contracts the graph, which leaves a fixed
    share of the nodes on average, so rounds grow with the logarithm of the longest chain. Hashes keep ordered chains
    from shrinking one node at a time. Isolated nodes are not listed.
    """
    rank = lambda c: F.struct(F.xxhash64(c), F.col(c))
    nodes = None
    edges = edges.where("a != b")
    edges = checkpoint(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    while not edges.isEmpty():
        heads = checkpoint(
            edges.groupBy("a").agg(F.min(rank("b")).alias("least"))
            .select(F.col("a").alias("node"), F.least(F.struct(F.xxhash64("a"), F.col("a").alias("b")), "least")["b"].alias("head")))
        if nodes is None:
            nodes = heads
        else:
            nodes = nodes.join(heads.select(F.col("node").alias("head"), F.col("head").alias("next")), "head", "left").select(
                "node", F.coalesce("next", "head").alias("head"))
        left, right = heads.select(F.col("node").alias("a"), F.col("head").alias("x")), heads.select(F.col("node").alias("b"), F.col("head").alias("y"))
        edges = checkpoint(edges.join(left, "a").join(right, "b").where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    if nodes is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    least = nodes.groupBy("head").agg(F.min("node").alias("component"))
    return nodes.join(least, "head").select("node", "component")
