"""Connected components of a graph whose edges no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.common import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Each round links every node's neighbours to the smallest one nearby: first
    the larger neighbours, then the smaller ones. Rounds repeat until each
    component is a star, which takes about as many as the logarithm of its
    longest path. A node with very many neighbours only enters sums that are
    combined before the shuffle and joins whose large keys Spark splits.
    """
    stars = cut(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        larger = both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        linked = cut(larger.distinct())
        smallest = linked.groupBy("a").agg(F.min("b").alias("low"))
        smaller = linked.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = cut(smaller.filter("a > b").union(smallest.select("a", "low")).distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(stars.select("b", "b").distinct())
