"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.session import materialize


def _linked_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least of them and the node.

    Either neighbours larger than the node, or the node with its smaller neighbours.
    """
    both = edges if larger_only is False else edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    if larger_only:
        return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    others = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("a", F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """Return node and component, the least node it is connected with, from edges (a, b).

    Only nodes with an edge to another node appear.  Every round turns chains into stars in
    two steps and saves the edges to shared storage; the number of rounds grows with the
    logarithm of the longest path.
    """

    def clean(found: DataFrame) -> DataFrame:
        return found.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges, before = materialize(clean(edges)), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        edges = materialize(clean(_linked_to_least(clean(_linked_to_least(edges, True)), False)))
