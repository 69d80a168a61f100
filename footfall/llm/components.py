"""Connected components of a graph whose links may be many more than one machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that it can reach.

    Links are turned into stars around the smallest node by alternating two steps: each node links its
    larger neighbours to its smallest one, then its smaller neighbours. The number of rounds grows with
    the logarithm of the longest chain. A node's neighbours are never gathered in one row: the smallest
    is an aggregate that is joined back, so that a hub with very many links can be split. Every round is
    written to shared storage. Nodes without a link, and links from a node to itself, are left out.
    """
    spark = links.sparkSession
    stars = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), spark, "links")
    before = None
    while True:
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or state[0] == 0:
            break
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .where("a <> b").distinct())
        larger = materialize(larger, spark, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = materialize(smaller.union(least).distinct(), spark, "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
