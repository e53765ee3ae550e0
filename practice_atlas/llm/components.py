"""Connected components of links between integer nodes, wholly in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practice_atlas.session import materialise


def _pull(links: DataFrame) -> DataFrame:
    """Tie every node's neighbours to the smallest of them. ``links`` has each
    node's neighbours in ``node``, ``other``; so has the result, once."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least.withColumn("least", F.least("node", "least")), "node")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node``, ``root``: the smallest node that each linked node reaches.

    ``links`` has the integer columns ``a`` and ``b``. Roots themselves have no
    row. Each round replaces the links by ones to smaller nodes that keep what
    is connected, until every component is a star round its smallest node;
    the number of rounds grows with the logarithm of the longest path. Every
    round is a written table, so a lost executor costs one round at most.
    """
    edges = links.select(F.least("a", "b").alias("node"), F.greatest("a", "b").alias("other")).where("node < other")
    edges = materialise(edges.distinct(), "components")
    state = None
    while True:
        both = edges.union(edges.select("other", "node"))
        # Larger neighbours of each node go to its smallest neighbour, ...
        large = _pull(both).where("other > node").select(F.col("least").alias("node"), "other").where("node < other").distinct()
        # ... then smaller ones, and the node itself.
        down = large.select(F.col("other").alias("node"), F.col("node").alias("other"))
        small = _pull(down)
        edges = materialise(
            small.select(F.col("least").alias("node"), "other")
            .union(small.select(F.col("least").alias("node"), F.col("node").alias("other")))
            .where("node < other")
            .distinct(),
            "components",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("other").alias("node"), F.col("node").alias("root"))
        state = now
