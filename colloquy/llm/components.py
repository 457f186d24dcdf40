"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones. Both keep the
    components, and the links end as stars around the smallest nodes, after a
    number of rounds that grows with the logarithm of the graph. Each round is
    one aggregation and one join on the node, so a node with very many links is
    summed before the exchange and split by adaptive joins.
    """
    links = materialize(_downward(links.select(F.col(a).alias("u"), F.col(b).alias("v"))))
    while True:
        before = _state(links)
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        links = _downward(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        handed = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(_downward(handed.unionByName(least.withColumnRenamed("m", "v"))))
        if _state(links) == before:
            break
    roots = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
