"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.frames import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Each node hands its least neighbour to its greater neighbours."""
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (both.join(least, "node").where("root > node")
            .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Each node links its lesser neighbours, and itself, to the least of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = (links.join(least, "node").where("root > least")
             .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for all nodes but the roots.

    ``links`` has two columns of one orderable type. Both steps keep components
    as they are and shrink every tree towards a star, so the number of rounds
    grows with the logarithm of the longest chain. Links stay in tables; only a
    checksum reaches the driver.
    """
    a, b = (F.col(name) for name in links.columns)
    links = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                        .distinct())
    checksum = F.struct(F.count("*"), F.bit_xor(F.xxhash64("node", "root")))
    before = links.agg(checksum).first()[0]
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        after = links.agg(checksum).first()[0]
        if after == before:
            return links
        before = after
