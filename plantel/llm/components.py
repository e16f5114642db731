"""Connected components by alternating large-star and small-star.

Links are pairs of ids.  Both steps hang neighbours onto the smallest id near
them: large-star moves a node's larger neighbours to the smallest id it
knows, small-star does so with its smaller ones.  Repeated until nothing
changes, every node hangs directly on the smallest id of its component.

Neighbourhoods are never gathered: each step is a grouped minimum joined back
to the links, so a node with many links is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantel.session import cut_lineage


def large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.filter("a != b")  # no more links than before, so repeated ones may stay


def small_star(links: DataFrame) -> DataFrame:
    """``a`` is the larger id of each link, as both steps return them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _links(moved.unionByName(least.withColumnRenamed("least", "b")))


def _links(pairs: DataFrame) -> DataFrame:
    return pairs.filter("a != b").distinct()


def only_stars(links: DataFrame) -> bool:
    """Whether every id is either the smaller one of its links or the larger one of a single link."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
        links.select(F.col("b").alias("id"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))
    )
    roles = ends.groupBy("id").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return roles.filter("hangs > 0 and hangs + holds > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked id but the smallest ones.

    ``links`` has columns ``a`` and ``b``; order and repetition don't matter.
    """
    spark = links.sparkSession
    stars = cut_lineage(_links(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), spark, "components")
    while not only_stars(stars):
        stars = cut_lineage(small_star(large_star(stars)), spark, "components")
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
