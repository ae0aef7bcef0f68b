"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.shared import cut_lineage


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every ``a`` has one link, to a node that is no ``a`` itself."""
    ends = links.select("a", F.lit(1).alias("links"), F.lit(False).alias("centre")).union(links.select("b", F.lit(0), F.lit(True)))
    nodes = ends.groupBy("a").agg(F.sum("links").alias("links"), F.max("centre").alias("centre"))
    return nodes.where("links > 1 or (links = 1 and centre)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The ``component`` (least node) of every ``node`` in ``links(a, b)``.

    Alternating star contraction: larger neighbours are linked to the least
    neighbour, then smaller ones are, until the links form one star per
    component.  Each step is an aggregation and a join on the small table of
    links; no component is gathered anywhere, and a node with very many links
    is only ever the unique side of a join.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        large = both.join(_least_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct().persist()
        least = _least_neighbour(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = cut_lineage(small.union(least).where("a <> b").distinct())
        large.unpersist()
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
