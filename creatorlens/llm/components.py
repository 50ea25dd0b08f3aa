"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.scratch import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``edges`` (``a`` and ``b``, of one orderable type).

    Large and small stars in turn (Kiveris et al., "Connected Components in MapReduce and Beyond"): each node joins
    its neighbours to the smallest node it knows, first the larger neighbours, then the smaller ones. The minimum of a
    node is aggregated before rows are shuffled, so nodes with many neighbours aren't gathered in one task.
    """
    edges = written(_directed(edges))
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _directed(large)
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select("b", "low").union(least)
        edges = written(_directed(small.toDF("a", "b")))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger to the smaller node; no loops."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
