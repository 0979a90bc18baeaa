"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node with a link to another one; a component is named by its lowest node.

    ``links`` has two columns of numbers. In turn, each node's greater neighbours and then
    its lower ones are linked to the lowest neighbour, until all of them are stars. Each
    round is checkpointed.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = links.filter("high > low").distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.min("low").alias("lowest"))
        greater = both.join(lowest, "high").filter(F.col("low") > F.col("high"))
        links = greater.select(F.col("low").alias("high"), F.least("high", "lowest").alias("low")).distinct()

        lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
        lower = links.join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        links = lower.filter("high > low").unionByName(lowest.toDF("high", "low")).distinct().checkpoint()

        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before:
            return links.toDF("node", "component")
        before = now
