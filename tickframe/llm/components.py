"""Connected components of a link table, by alternating star contractions.

Every round replaces the links by links to smaller nodes (large star, then small star) until
each node points at the smallest node of its component. Rounds grow with the logarithm of the
number of nodes; minima are combined before the shuffle, so a node with very many links costs
no single task more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min(F.least("node", "low")).alias("root"))
    return both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("root").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("low").alias("root"))
    moved = links.join(least, "node").where("low <> root").select(F.col("low").alias("node"), F.col("root").alias("low"))
    return moved.unionByName(least.select("node", F.col("root").alias("low"))).distinct()


def _settled(links: DataFrame) -> bool:
    """True if every node has one link and none leads on: each node then points at its component's smallest."""
    ends = links.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    tally = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return tally.where("out > 1 OR out = 1 AND into = 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node, low`` links between comparable ids in, ``node, component`` out.

    ``component`` is the smallest node reachable. The smallest nodes themselves and nodes without
    links do not appear: their component is their own id. Self-links and repeated links are harmless.
    """
    now = stored(
        links.where("node <> low").select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low")).distinct(),
        "components",
    )
    while not _settled(now):
        now = stored(_small_star(_large_star(now)), "components")
    return now.select("node", F.col("low").alias("component"))
