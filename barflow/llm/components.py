"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tables import staged


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every ``v`` of a node ``u``, and ``u`` itself, to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = edges.join(smallest, "u")
    return (joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.select("u", F.col("m").alias("v")))
            .where("u != v").distinct())


def _relinked(edges: DataFrame) -> DataFrame:
    """Link larger neighbours, then all of them, to the smallest: a step towards one star per component."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    outward = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _linked_to_smallest(outward.distinct())


def connected_components(spark: SparkSession, links: DataFrame, rounds: int | None = None) -> DataFrame:
    """Per linked node but the smallest of its component: ``node`` and ``root``, that smallest node.

    ``links`` has two bigint columns, a and b.  Rounds of relinking turn
    every component into a star around its root; their number grows with
    the logarithm of the longest path.  With ``rounds``, only so many are
    run: nodes with one root are connected, a component may have several
    roots, and the result still links all its nodes.
    """
    edges = staged(spark, links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u != v").distinct(), "links")
    before, done = None, 0
    while done != rounds:
        if rounds is None:
            now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
            if now == before:
                break
            before = now
        edges = staged(spark, _relinked(edges), "links")
        done += 1
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
