"""Connected components of a graph held in a table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``(node, component_id)`` of every node that ``edges`` (a long, b long) links to another.

    The id is the smallest node reachable. Every pass points each node's
    larger neighbours, then its smaller ones, to the smallest node around it,
    until nothing moves; the number of passes grows with the logarithm of a
    component's width. Edges stay in tables throughout; each pass ends in a
    checkpoint, so a lost executor costs one pass at most.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    before, now = None, _state(edges)
    while now != before:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        around = larger.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = around.union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        before, now = now, _state(edges)
    return edges.union(edges.select("b", "b").distinct()).toDF("node", "component_id")
