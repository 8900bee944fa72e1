"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serprank.llm.tables import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Links every node's neighbours to the smallest of them, or to the node if it is smaller: the larger neighbours, or the others.

    Only smallest values are gathered per node, so a node with many neighbours needs no more memory.
    """
    both = edges.union(edges.select("b", "a")) if large else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
    linked = both.join(low, F.col("a") == F.col("node"))
    if large:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.select("b", "low").union(low.select("node", "low")).toDF("a", "b").where("a != b")


def components(edges: DataFrame) -> DataFrame:
    """Node and component (its smallest node) for every node with an edge. Input: a and b, in either order; loops are ignored.

    Alternates two steps that keep the components and flatten their trees, until
    every node hangs on its component's smallest node.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "edges")
    before = None
    while True:
        edges = stored(_star(_star(edges, True).distinct(), False).distinct(), "edges")
        # The edges are unchanged when both of their sums are.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops.select("node", F.col("node").alias("component")))
