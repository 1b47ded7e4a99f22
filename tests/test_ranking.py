"""Ranks, percentiles, row numbers and scaling, including partition invariance."""

from pyspark.sql import functions as F
from panelscore.operators.ranking import number_rows, value_counts
from panelscore.operators.scale import plus_scale


def test_plus_scale_golden(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, None)], "k int, p double")
    got = {r["k"]: r["index"] for r in plus_scale(df, [("p", "index")]).collect()}
    assert got == {1: 90.0, 2: 100.0, 3: 110.0, 4: None}


def test_value_counts_match_brute_force_and_ignore_partitioning(spark):
    import random

    rnd = random.Random(3)
    rows = [(rnd.choice([1, 2]), float(rnd.randint(0, 40))) for _ in range(600)] + [(1, 7.0)] * 200
    df = spark.createDataFrame(rows, "g int, v double")
    expected = {}
    for g, v in rows:
        same = [x for h, x in rows if h == g]
        expected[(g, v)] = (sum(x < v for x in same), sum(x == v for x in same), len(same))
    for parts in (1, 7):
        got = value_counts(df.repartition(parts), ["g"], "v").collect()
        assert {(r.g, r.v): (r.n_below, r.n_equal, r.n_group) for r in got} == expected


def test_one_far_value_leaves_a_group_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.range(4000).select(F.lit(1).alias("g"), F.when(F.col("id") == 0, 1e12).otherwise(F.col("id").cast("double")).alias("v"))
        counts = value_counts(df, ["g"], "v")
        assert counts.where("n_below != if(v = 1e12, 3999, v - 1) or n_group != 4000").count() == 0
        rows = counts.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert rows < 2500
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_approx_percentiles_within_tolerance(spark, data_dir):
    from panelscore.plans import reports

    exact = reports.percentile_rank(spark, data_dir)
    approx = reports.approx_percentile_rank(spark, data_dir)
    key = ["id", "year", "side_k", "loaded_at", "feature", "value"]
    exact = exact.withColumn("side_k", F.coalesce("side", F.lit("~")))
    approx = approx.withColumn("side_k", F.coalesce("side", F.lit("~")))
    a = exact.groupBy(*key).agg(F.collect_list("pct").alias("e"))
    b = approx.groupBy(*key).agg(F.collect_list("pct").alias("p"))
    joined = a.join(b, key, "full")
    assert joined.where(F.col("e").isNull() | F.col("p").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("e")[0] - F.col("p")[0]))).first()[0]
    assert worst <= 0.01
    assert approx.count() == exact.count()


def test_number_rows_is_a_total_order(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(500)], "a int, b int")
    out = number_rows(df.repartition(5), [F.col("a").desc(), F.col("b")], "n").orderBy("n").collect()
    assert [r.n for r in out] == list(range(1, 501))
    assert [(r.a, r.b) for r in out] == sorted(((r.a, r.b) for r in out), key=lambda t: (-t[0], t[1]))
