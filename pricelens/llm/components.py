"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.sources.storage import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has the long columns ``a`` and ``b``. Each round points every
    node at the smallest of its neighbours, first from the larger and then
    from the smaller ones, until only stars around the smallest nodes remain;
    the number of rounds grows with the logarithm of the longest chain. Every
    round is one row per link at most and is written to the checkpoint folder.
    """
    spark = links.sparkSession
    edges = reliable_checkpoint(spark, _distinct(links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    before = _digest(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = _distinct(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                          .union(lowest.select("a", F.col("low").alias("b"))))
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = reliable_checkpoint(spark, _distinct(edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                                                     .union(lowest.select("a", F.col("low").alias("b")))))
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a > b").distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
