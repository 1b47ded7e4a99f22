"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, from links in columns ``a`` and ``b`` (integers).

    Returns ``node``, ``component`` (the smallest node reachable) for every node but the smallest of each
    component. Links are rewired to the smallest neighbour in alternating large-star and small-star
    steps until nothing changes, which takes a number of rounds that grows with the logarithm of the
    graph's size; every round is checkpointed. Self-links, repeated links and nulls are ignored.
    """
    checkpoint_dir(links.sparkSession)
    large, small = F.greatest("a", "b"), F.least("a", "b")
    links = links.where(F.col("a") != F.col("b")).select(large.alias("a"), small.alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        rewired = links.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = rewired.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
