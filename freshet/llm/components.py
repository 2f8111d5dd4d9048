"""Connected components of a large graph, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Find the component of every node of an undirected graph with columns ``a`` and ``b``.

    Returns ``node`` and ``component`` (its smallest node) for nodes that have a
    link; the smallest nodes themselves are left out, and so are nulls and loops.

    Each round first ties every node's larger neighbours to the smallest one
    around it, then its smaller ones, so that components turn into stars in a
    number of rounds that grows with the logarithm of their size.  Nothing but a
    count and a checksum of the links reaches the driver.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
        ).select("col.a", "col.b").where("a != b").distinct()
        edges = stored(smaller, "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first())
