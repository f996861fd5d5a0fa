"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import snapshot


def _hook(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's larger neighbours (``upward``), or the node and its
    smaller neighbours, to the smallest node among them and itself."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if upward else both.filter("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = near.join(least, "a")
    if upward:
        linked = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))
        )
    return linked.filter("a <> b").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has one edge, to a node that is no ``a`` itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    return nodes.filter("up > 1 or (up = 1 and n > 1)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) of every
    node of ``edges``, a table of node pairs ``a``, ``b``.

    Alternates linking larger and smaller neighbours to the smallest one until
    every component is a star. A node with very many neighbours is combined
    before it is shuffled; the number of passes grows with the logarithm of
    the longest path. Repeated edges and edges of a node to itself do no harm.
    """
    now = snapshot(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    while not _all_stars(now):
        now = snapshot(_hook(_hook(now, upward=True), upward=False), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct()
    )
