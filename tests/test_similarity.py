"""Neighbour search and comparison statistics."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F


def test_approx_neighbours_recall(spark, data_dir):
    from panelscore.plans import similarity

    exact = similarity.nearest_neighbors(spark, data_dir)
    approx = similarity.approx_nearest_neighbors(spark, data_dir)
    key = ["id", "year", "side_k", "loaded_at"]
    exact = exact.withColumn("side_k", F.coalesce("side", F.lit("~")))
    approx = approx.withColumn("side_k", F.coalesce("side", F.lit("~")))
    e = exact.groupBy(*key).agg(F.collect_set(F.struct("neighbor_id", "neighbor_side", "neighbor_loaded_at")).alias("e"))
    a = approx.groupBy(*key).agg(F.collect_set(F.struct("neighbor_id", "neighbor_side", "neighbor_loaded_at")).alias("a"))
    j = e.join(a, key, "left").select(
        (F.size(F.array_intersect("e", F.coalesce("a", F.array()))) / F.size("e")).alias("recall")
    )
    assert j.agg(F.avg("recall")).first()[0] >= 0.9
