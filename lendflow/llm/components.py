"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its least node.

    Each step hangs the neighbours of a node on the least of them: first the larger neighbours,
    then the node and its smaller ones. Paths halve in length with every step, so the number of
    steps grows with the logarithm of the longest path. The links are checkpointed after each
    step; a hot node only costs partial aggregates and a join that adaptive execution may split.
    Links of a node to itself and repeated links are allowed; an empty table gives no rows.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct()
    state = None
    while True:
        edges = edges.checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.selectExpr("a node", "b component").union(edges.select("b", "b")).distinct()
        state = now
        edges = _lower_star(_upper_star(edges))


def _upper_star(edges: DataFrame) -> DataFrame:
    """Larger neighbours of each node are linked to the least node of its neighbourhood."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").selectExpr("b a", "least b").distinct()


def _lower_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the least of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    hung = edges.join(least, "a").where("b > least").selectExpr("b a", "least b")
    return hung.union(least).distinct()
