"""Laws of the attribution summaries on the fixed ensembles."""

from pyspark.sql import functions as F

from panelscore import spec
from panelscore.operators import attribution
from panelscore.plans import explain, scoring


def test_shares_sum_to_one_and_orders_are_complete(spark, small_dir):
    shares = explain.attribution_share(spark, small_dir)
    key = ["id", "year", "side", "loaded_at", "model"]
    # Exact repeats share a key, so each group holds whole copies of eleven rows.
    per = shares.groupBy(*key).agg(
        (F.sum("share") / (F.count(F.lit(1)) / 11)).alias("s"),
        F.array_distinct(F.sort_array(F.collect_list("order"))).alias("o"),
        (F.count(F.lit(1)) % 11).alias("rest"),
    )
    bad = per.where((F.abs(F.col("s") - 1) > 1e-9) & (F.col("s") != 0))
    assert bad.count() == 0
    assert per.where(F.col("rest") != 0).count() == 0
    assert per.where(F.col("o") != F.array(*[F.lit(i) for i in range(1, 12)])).count() == 0


def test_shares_take_equal_sizes_by_name_and_add_up_each_row_once(spark):
    wide = spark.createDataFrame([(1, 1.0, 2.0, 3.0, [-2.0, 2.0, 4.0]), (2, None, 5.0, 6.0, [0.0, -0.0, 0.0])], "id long, b double, a double, c double, phi_m array<double>")
    shares = attribution.shares(wide, ["id"], ["m"], ["b", "a", "c"])
    assert [tuple(r) for r in shares.orderBy("id", "order").collect()] == [
        (1, "m", "c", 3.0, 4.0, 4.0, 0.5, 1), (1, "m", "a", 2.0, 2.0, 2.0, 0.25, 2), (1, "m", "b", 1.0, -2.0, 2.0, 0.25, 3),
        (2, "m", "a", 5.0, 0.0, 0.0, 0.0, 1), (2, "m", "b", None, 0.0, 0.0, 0.0, 2), (2, "m", "c", 6.0, 0.0, 0.0, 0.0, 3),
    ]
    # The plan is printed from its last step to its first: the total is found before rows are multiplied.
    plan = shares._jdf.queryExecution().optimizedPlan().toString()
    assert "AS _total" in plan.split("Generate", 1)[1]


def test_grades_and_importance_shares(spark, small_dir):
    prof = explain.grade_profile(spark, small_dir)
    grades = [f"{f}_grade" for f in spec.FEATURES]
    shares = [f"{f}_importance_pct" for f in spec.FEATURES]
    row = prof.agg(*[F.min(g) for g in grades], *[F.max(g) for g in grades]).first()
    assert min(row) >= 20 and max(row) <= 80
    total = sum(F.col(c) for c in shares)
    assert prof.where((F.abs(total - 100) > 1e-6) & (total != 0)).count() == 0


def test_index_points_add_up_to_the_index(spark, small_dir):
    ens = __import__("panelscore.plans.stages", fromlist=["ensemble"]).ensemble(spark, small_dir)
    points = explain.attribution_index_points(spark, small_dir)
    scored = scoring.score_with_ensemble(spark, small_dir)
    stats = scored.agg(*[F.avg(m.prediction).alias(f"m_{m.name}") for m in spec.MODELS],
                       *[F.stddev_samp(m.prediction).alias(f"s_{m.name}") for m in spec.MODELS]).first()
    key = ["id", "year", "side", "loaded_at"]
    # Exact repeats share a key: average over the copies.
    sums = points.groupBy(*key, "model").agg((F.sum("points") / (F.count(F.lit(1)) / 11)).alias("p")).collect()
    idx = {tuple(r[k] for k in key): r for r in scored.select(*key, *spec.INDEX_COLUMNS).distinct().collect()}
    checked = 0
    for r in sums:
        row = idx.get(tuple(r[k] for k in key))
        m = r["model"]
        if row is None or row[m] is None:
            continue
        want = 100 + 10 * (ens.base_value(m) - stats[f"m_{m}"]) / stats[f"s_{m}"] + r["p"]
        assert abs(want - row[m]) < 1e-6
        checked += 1
    assert checked > 0


def test_global_importance_uses_every_training_row(spark, small_dir):
    gi = explain.global_importance(spark, small_dir).collect()
    scored = scoring.score_with_ensemble(spark, small_dir)
    for m in spec.MODELS:
        n = scored.where(F.col(m.prediction).isNotNull()).count()
        rows = [r for r in gi if r["model"] == m.name]
        assert len(rows) == 11 and {r["n"] for r in rows} == {n}
        assert sorted(r["rank"] for r in rows) == list(range(1, 12))
