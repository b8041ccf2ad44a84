"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import written


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) of every node with an edge, from rows with the
    integers ``node`` and ``root`` in either order.

    Each pass links the neighbours of a node to the smallest of them, first the larger ones and then the smaller
    ones, until every component is a star. The number of passes grows with the logarithm of the longest path.
    A node with very many neighbours is safe: their minimum is combined before the shuffle, and what is then
    joined to them can be split.
    """
    ends = F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    links = written(edges.where("node != root").select(*ends).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 31))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), "least")
        larger = larger.withColumnRenamed("least", "root").where("node != root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        links = written(
            smaller.select("node", F.col("least").alias("root"))
            .unionByName(smaller.select(F.col("root").alias("node"), F.col("least").alias("root")))
            .where("node != root")
            .distinct()
        )
    return links.unionByName(links.select(F.col("root").alias("node"), "root").distinct())
