"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.llm.scratch import stored


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that ``edges(u long, v long)`` links to another.

    ``component`` is the smallest node of the component. Alternates the large-star and the
    small-star step: each node links its larger (then its smaller) neighbours to the smallest
    one it knows, until every edge joins a node to its component's smallest node. The number
    of edges never grows and a step is one aggregation and one join, so no task holds a
    component.
    """
    links = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"),
                                                 F.least("u", "v").alias("v")).distinct(), "links")
    before, now = None, _signature(links)
    while now != before:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m").select("v", "m")
                 .union(least).toDF("u", "v").distinct())
        links = stored(small, "links")
        before, now = now, _signature(links)
    return links.union(links.select("v", "v").distinct()).toDF("node", "component")
