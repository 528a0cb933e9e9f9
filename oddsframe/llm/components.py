"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For every ``a``: the least of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("_b")).select(
        "a", F.least("a", "_b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with its component's least node.

    Returns ``node`` and ``component``. Alternates two steps (Kiveris et al.,
    2014): hang larger neighbours, then smaller ones, on the least neighbour,
    until the edges stop changing. A node with very many neighbours is reduced
    to its least neighbour before the shuffle, and its edges are spread by
    adaptive execution in the join. Every round is written to the checkpoint
    folder. Edges with a null end and edges to the node itself say nothing.
    """
    # One pass turns every edge towards its lesser end; the query behind ``edges`` runs once.
    edges = edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                      .first())
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_least_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = _least_neighbour(large)
        small = large.join(least, "a").where("b > least").select(
            F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
                least.select("a", F.col("least").alias("b")))
        edges = small.where("a > b").distinct().checkpoint()
