"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node``, ``root``.

    ``links`` has ``a`` and ``b``; nulls and self-links are ignored. Alternates
    large-star and small-star steps, which hang the neighbours of every node on
    their smallest one, until nothing changes. The number of rounds grows with
    the logarithm of the longest path.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = cut_lineage(edges)
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        hung = edges.join(least, "u")
        edges = hung.select("u", F.col("m").alias("v")).unionByName(hung.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = cut_lineage(edges.where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        seen = now
