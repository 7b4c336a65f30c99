"""Connected components of a large graph by alternating star contraction.

Each pass hangs the neighbours of a node below the smallest of them, first the larger neighbours,
then the smaller ones.  Stars merge quickly, so the number of passes grows with the logarithm of
the largest component, and no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskloop.session import stage


def _hang(edges: DataFrame, towards_larger: bool) -> DataFrame:
    """Edges (node, root) after one pass over ``edges`` (a, b)."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if towards_larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = near.join(least, "a")
    moved = (joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if towards_larger
             else joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
                 least.select("a", F.col("m").alias("b"))))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of ``links``.

    ``links`` has two columns of one orderable type; loops and nulls are ignored, and a node
    without a link to another is not in the result.
    """
    spark = links.sparkSession
    first, second = links.columns[:2]
    edges = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    edges = stage(spark, edges.where(F.col(first) != F.col(second)).distinct(), "component_edges")
    state = None
    while True:
        edges = stage(spark, _hang(_hang(edges, True), False), "component_edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        state = now
