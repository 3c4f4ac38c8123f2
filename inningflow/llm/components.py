"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (
        both.join(least, "node").where(F.col("near") > F.col("node"))
        .select(F.col("near").alias("a"), F.least("least", "node").alias("b")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Links come as a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (
        links.join(least, "a")
        .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        .select("l.*").where("a != b").distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node with a link to another; component is the smallest node.

    `links` has two columns of one orderable type, in any direction, repeats and self-links
    allowed. Alternates large-star and small-star steps until nothing changes, which takes a
    logarithmic number of rounds; each round is written to the checkpoint folder, so a lost
    executor costs one round and the plan stays short. Nothing is gathered on the driver but
    a count and a checksum.
    """
    links = links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.toDF("node", "component").union(links.select("b", "b").distinct())
        seen = now
        links = _small_star(_large_star(links)).checkpoint()
