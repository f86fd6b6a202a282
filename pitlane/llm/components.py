"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.session import cut_lineage


def _smallest(edges: DataFrame) -> DataFrame:
    """Adds ``low``, the smallest of a node ``a`` and its neighbours ``b``; combined before the shuffle."""
    return edges.join(edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")), "a")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``edges`` has ``a`` and ``b``. Alternates two steps until nothing changes: link larger neighbours to
    the smallest one, then smaller ones. Each step keeps the components and the number of edges, and the
    graph ends as stars; the number of turns grows with the logarithm of the nodes.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _smallest(large)
        small = low.select("b", "low").union(low.select("a", "low")).toDF("a", "b").where("a <> b").distinct()
        edges = cut_lineage(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "root")
        state = now
