"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``) with the smallest node it reaches.

    Alternates large-star and small-star rounds until the links no longer
    change; then every node points straight at its component's smallest node.
    A round is two aggregations that combine before their shuffle and two
    joins, so no task gathers the links of a busy node.  Returns ``node`` and
    ``component``; nodes without a link to another node have no row.
    """
    current = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                     "links")
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang_on_smallest(both, F.col("b") > F.col("a"))
        small = _hang_on_smallest(large, F.lit(True))
        current = stored(small, "links")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _hang_on_smallest(links: DataFrame, moved) -> DataFrame:
    """Link each node's chosen neighbours, and the node itself, to its smallest neighbour."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    neighbours = links.where(moved).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return (neighbours.unionByName(lowest.select("a", F.col("low").alias("b"))).where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
