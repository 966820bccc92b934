"""Connected components of links between documents, kept in DataFrames throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (``a, b``); the component is its smallest node.

    Links are rewritten until every node hangs on its component's smallest: each node's larger neighbours are linked to its smallest
    neighbour, then its smaller ones are. Both steps keep components whole, and the number of rounds grows with the
    logarithm of their diameter. Every round is written to the checkpoint folder. A node with many links is
    only the key of an aggregate and of a join, which adaptive execution splits. Links with a NULL end are ignored.
    """
    checkpoint_root(links.sparkSession)

    def state(edges: DataFrame) -> tuple:
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(smallest, "a")
        edges = (smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(smallest.select("a", "low")).distinct().checkpoint())
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
