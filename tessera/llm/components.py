"""Connected components of a large, sparse set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Assign every node of ``links`` (two BIGINT columns ``a, b``) to the
    smallest node it can reach.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest neighbour, then every node points its smaller
    neighbours there.  Chains shrink by about half each time, and only minima
    are aggregated, so a node with very many links combines before the
    shuffle.  Returns ``node, component``; an empty input gives no rows, and
    links from a node to itself or to null are ignored.
    """
    links = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                     F.least("a", "b").alias("low")).distinct())
    before = None
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (both.join(least, "node").where("other > node")
                  .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
                  .distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = (larger.join(least, "high").where("low <> least")
                   .select(F.col("low").alias("high"), F.col("least").alias("low")))
        links = cut_lineage(smaller.union(least.select("high", "least")).distinct())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
