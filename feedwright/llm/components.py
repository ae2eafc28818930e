"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.session import checkpoint


def _contracted(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step; every output row points from a larger to a smaller node."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
    moved = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest reachable node) for every node of `links` (a, b).

    Nodes are longs. Rows with a null and links of a node to itself count for nothing. Each step
    shrinks every component towards a star around its smallest node; tables of links are written
    between steps and only two numbers reach the driver.
    """
    links = checkpoint(links.select("a", "b").where("a <> b"))
    state = None
    while True:
        links = checkpoint(_contracted(links))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 30))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = now
