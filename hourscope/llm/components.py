"""Connected components of a table of links, by alternating stars.

Links are rewired until every node points at the smallest node it can reach.
The table never grows beyond twice the links and each round halves long paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Add ``m``: the least of ``a`` and all it is linked to.  Sums up before the join, so a hub is no hot spot."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(least, "a").withColumn("m", F.least("a", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b); ``root`` is the smallest node of its component.

    Links of a node with itself and repeated links don't matter.  Needs a
    checkpoint folder, as each round cuts the lineage.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = stars.select(F.col("a").alias("node")).union(stars.select("b")).distinct()
    seen = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _least_neighbour(large)
        stars = (
            small.select("a", F.col("m").alias("b")).union(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
            .filter("a > b").distinct().checkpoint()
        )
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return nodes.join(stars.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("root")
    )
