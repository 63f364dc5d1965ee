"""Connected components of a graph given as a table of links.

Alternating star contraction: each round points every node's larger
neighbours at its smallest one, then its smaller neighbours too, until each
component is a star around its smallest node.  Rounds grow with the logarithm
of a component's length, each is two aggregations and joins, and no component
is gathered in one task or on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climarc.llm.shared import stored


def _large_star(links: DataFrame) -> DataFrame:
    """``links`` runs from larger to smaller nodes."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("m")).select(F.col("high").alias("node"), F.least("high", "m").alias("m"))
    larger = links.select(F.col("low").alias("node"), "high")
    own = links.select(F.col("high").alias("node"), "high")
    return larger.unionByName(own).join(least, "node").where("high > m").select("high", F.col("m").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("m"))
    moved = links.join(least, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return moved.unionByName(least.select("high", F.col("m").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is
    its smallest node.  Links to oneself or null, and repeated or reversed
    links, change nothing; no links give an empty table."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    state = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
