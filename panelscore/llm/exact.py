"""Exact deduplication that keeps frequent texts out of the shuffle.

A Misra-Gries summary names the digests that may be frequent. Their exact
counts are taken with map-side combining, the verified ones are broadcast, and
their rows are resolved where they lie. Only the other digests are shuffled, so
no shuffled group holds more than ``support`` of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import checkpoint_dir
from .texts import ascii_lower


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.001) -> DataFrame:
    """Group texts that are equal but for the case of A-Z; of each group the row with the largest id stays.

    Returns one row per row of ``docs``: ``id_col``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the normalised text). A null text counts as empty. A null id never stays while
    the group has another; where all ids of a group are null, ``keep_id`` is null and all rows stay, as
    do rows that repeat the largest id. Other columns of ``docs`` are neither read nor returned.
    ``support`` (at least 0.0001) bounds the broadcast: it has 1 / ``support`` digests at most.
    """
    checkpoint_dir(docs.sparkSession)
    digests = docs.select(F.col(id_col).alias("id"), F.sha2(ascii_lower(F.col(text_col)), 256).alias("digest")).checkpoint()
    resolved = [F.max("id").alias("keep_id"), F.count("*").alias("group_size")]

    candidates = digests.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    least = digests.count() * support
    frequent = digests.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*resolved).where(F.col("group_size") > least)

    split = digests.join(F.broadcast(frequent), "digest", "left")
    group = Window.partitionBy("digest")
    others = split.where(F.col("group_size").isNull()).select("id", "digest", F.max("id").over(group).alias("keep_id"), F.count("*").over(group).alias("group_size"))
    rows = split.where(F.col("group_size").isNotNull()).select("id", "digest", "keep_id", "group_size").unionByName(others)
    return rows.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
