"""Connected components of a graph given as links, by alternating star contraction.

Each round points every node at the smallest neighbour it knows, first for larger neighbours and
then for smaller ones. Chains shorten by about half a round, so the rounds grow with the
logarithm of the longest chain, and the number of links never grows. Links live in the shared
folder between rounds; only their count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage


def _both(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def component_labels(links: DataFrame) -> DataFrame:
    """``node, label``: the smallest node of each component, for the nodes that have a link."""
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, last = stage(links, "component-links"), None
    while True:
        # Larger neighbours move to the smallest node in reach.
        least = _both(links).groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("node"), F.least("a", "m").alias("m"))
        moved = _both(links).where("b > a").join(least, F.col("a") == F.col("node")).select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Smaller neighbours, and the node itself, move to the smallest of them.
        small = moved.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
        linked = moved.join(small, F.col("a") == F.col("node"))
        next_links = linked.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                   F.col("m").alias("b")).where("a != b").distinct()
        links = stage(next_links, "component-links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
        last = state
