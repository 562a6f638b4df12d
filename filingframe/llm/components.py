"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.llm.storage import checkpoint


def _star(links: DataFrame) -> DataFrame:
    """Ties every neighbour of a node, and the node, to the smallest of them.

    The smallest neighbour comes from an aggregate that combines before its shuffle, so a node
    with very many links is never gathered in one task.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, for every end of a link.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of a node to itself
    do not matter. Every round replaces each link by links to smaller nodes until none changes.
    """
    def canonical(pairs: DataFrame) -> DataFrame:
        return (pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())

    def both(pairs: DataFrame) -> DataFrame:
        return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    now, before = checkpoint(canonical(links)), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        larger = canonical(_star(both(now)))  # every node's neighbours meet its smallest one
        own = larger.groupBy("a").agg(F.min("b").alias("least"))
        now = checkpoint(canonical(larger.join(own, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                                   .unionByName(own.select("a", F.col("least").alias("b")))))
    ends = now.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
    return ends.unionByName(now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
