"""Connected components of a large edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); ``root`` is the smallest node of its component.

    Two steps alternate until nothing changes: each node ties its larger
    neighbours to its smallest one, then its smaller neighbours.  Both only
    group minima and join, so a node with very many links is never gathered in
    one place.  Each pass is written to the work folder.
    """
    links = saved(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    mark = _checksum(links)
    while True:
        both = links.union(links.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("low").alias("lo"))
        larger = larger.distinct()
        low = larger.groupBy("hi").agg(F.min("lo").alias("low"))
        smaller = larger.join(low, "hi").where("lo > low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        links = saved(smaller.union(low.toDF("hi", "lo")).distinct(), "links")
        now = _checksum(links)
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(roots)


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")),
                           F.bit_xor(F.xxhash64("lo", "hi"))).first())
