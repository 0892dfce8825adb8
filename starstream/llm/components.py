"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starstream.session import cut_lineage


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node``, ``component`` for every node that ``links`` names, in whole-number ids.

    ``component`` is the smallest node that can be reached.  Each round points a
    node's larger neighbours at its smallest one, then its smaller neighbours at
    the smallest of those, until every component is a star around its smallest
    node; rounds grow with the logarithm of the component size, not its
    diameter.  All steps are aggregates and joins on the node, so a node with
    very many links is pre-aggregated and its join partition can be split.
    Rows with a null end and links of a node to itself are left out; an empty
    table gives an empty result.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    stars = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .distinct())
    state = _fingerprint(stars)
    while True:
        stars = cut_lineage(_small_star(_large_star(stars)))
        after = _fingerprint(stars)
        if after == state:
            break
        state = after
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every neighbour above a node at the node's smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its neighbours, all below it, at the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free hash sum, to see whether a round changed anything."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
