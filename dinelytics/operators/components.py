"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelytics.sources.checkpoints import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every end
    of ``edges`` (``a``, ``b``; any comparable type, null ends are ignored).

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest it knows.  Every step
    is a grouped minimum, summed up before its shuffle, and one equi-join, so
    a node with very many neighbours is spread over tasks.  The number of
    steps grows with the logarithm of the graph's size.
    """
    links = settle(
        edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    state = None
    while state != (state := _state(links)) and state[0]:
        ends = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        nearest = ends.groupBy("node").agg(F.min("other").alias("first"))
        links = (
            ends.join(nearest, "node")
            .where("other > node")
            .select(F.col("other").alias("high"), F.least("node", "first").alias("low"))
            .distinct()
        )
        nearest = links.groupBy("high").agg(F.min("low").alias("first"))
        moved = links.join(nearest, "high").where("low <> first").select(F.col("low").alias("high"), F.col("first").alias("low"))
        links = settle(moved.union(nearest).distinct())
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct()
    )


def _state(links: DataFrame) -> tuple:
    """What two equal sets of links have in common."""
    return tuple(links.agg(F.count("*"), F.sum(F.hash("high", "low").cast("long"))).first())
