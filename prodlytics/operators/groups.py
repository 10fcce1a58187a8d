"""Groups of linked records: connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlytics.sources.warehouse import kept


def _settled(stars: DataFrame) -> bool:
    """Whether every node has one link upwards, to a node that has none."""
    ends = stars.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(stars.select("b", F.lit(0)))
    links = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return not links.agg(F.count(F.when((F.col("up") > 1) | (F.col("up") > F.col("least")), 1))).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for the links ``a``, ``b``.

    Alternates two steps until every component is a star: every node hands its larger neighbours,
    then its smaller ones, over to the smallest node that it knows. Each step is an
    aggregation and a join, so a node with very many links is never one task's list.
    Nodes are of any type that has an order. Only those with a link to another node are returned.
    """
    stars = kept(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _settled(stars):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct())
        stars = kept(small, "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
