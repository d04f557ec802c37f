"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on the smallest one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("top"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("top").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang the smaller neighbours of each node, and the node itself, on the smallest one."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("top"))
    lifted = down.join(least, "a").filter("b != top").select(F.col("b").alias("a"), F.col("top").alias("b"))
    return lifted.unionByName(least.select("a", F.col("top").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``); the component is its smallest node.

    Alternates two steps that turn each component into a star around its
    smallest node. The rounds grow with the logarithm of the graph's size, not
    with its diameter, and no step makes more edges than there were. Edges are
    written each round, so a round never repeats earlier ones. Nodes without an
    edge to another node are not returned.
    """
    edges = materialize(edges.select("a", "b").filter("a != b").distinct())
    before = None
    while True:
        edges = materialize(_small_star(_large_star(edges)).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
