"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.workspace import shared_root


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each vertex's larger (or else its smaller) neighbours to its smallest one.

    The smallest neighbour is a partial aggregate, so a vertex with very many
    links sends one row per task; only link rows are joined with it.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = both.join(least, "a")
    linked = joined.where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        linked = linked.union(least.select("a", F.col("least").alias("b")))
    return linked.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Map every vertex of ``edges`` (a, b: long) to the smallest vertex it reaches.

    Returns (vertex, component), without vertices that are their own
    component.  Null ends and loops link nothing.  The number of steps grows
    with the logarithm of the longest chain.  Each step is written to the
    session's checkpoint folder, so a lost executor costs one step at most.
    """
    shared_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
        links, linked = edges.agg(F.count("*"), F.count_distinct("a")).first()
        if links == linked and edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
