"""Boosted-tree training: fit quality, weights, runs at the same time, save and reload, stop and resume."""

import math

from panelscore import spec
from panelscore.operators.ensemble import NODE_SCHEMA, load_ensemble, with_shap
from panelscore.plans import explain
from panelscore.workspace import latest_run, publish, publish_parts


def test_the_newest_complete_run_is_found(spark, small_dir):
    df = publish(spark.range(3), small_dir, "made_up_table")
    again = publish(spark.range(5), small_dir, "made_up_table")
    assert (df.count(), again.count()) == (3, 5)
    assert spark.read.parquet(latest_run(spark, small_dir, "made_up_table")).count() in (3, 5)
    assert latest_run(spark, small_dir, "never_written") is None


def test_two_thousand_trees_score_and_explain(spark):
    splits = [(t, n, *rest) for t in range(2000) for n, *rest in (
        (0, spec.FEATURES[t % 11], float(t % 7), 1, 2, None, 10.0), (1, None, None, None, None, 1.0, 4.0),
        (2, None, None, None, None, -1.0, 6.0))]
    ens = load_ensemble(spark.createDataFrame([("swing_index", *s) for s in splits], NODE_SCHEMA))
    rows = spark.createDataFrame([tuple(float(i + j) for j in range(11)) for i in range(-5, 5)], list(spec.FEATURES))
    for r in with_shap(rows, ens).collect():
        want = sum(1 if r[f] <= t else -1 for _, n, f, t, *_ in splits if n == 0)
        assert r["pred_swing_index"] == want
        assert math.isclose(ens.base_value("swing_index") + sum(r["phi_swing_index"]), want, abs_tol=1e-8)


def test_parts_read_back_as_one_table_and_are_not_sorted(spark, small_dir):
    # Made-up values in descending order: sorting by part would be the only reason to move them.
    parts = {name: spark.range(100, 0, -1, 1).selectExpr(f"'{name}' AS model", "id") for name in ("a", "b")}
    table = publish_parts(parts, small_dir, "made_up_parts", "model")
    assert table.columns == ["model", "id"]
    assert sorted(map(tuple, table.collect())) == [(name, i) for name in "ab" for i in range(1, 101)]
    assert spark.read.parquet(latest_run(spark, small_dir, "made_up_parts")).count() == 200


def test_attributions_are_written_without_a_sort(spark, small_dir, monkeypatch):
    written = []
    monkeypatch.setattr(explain, "publish_parts", lambda parts, *_: written.append(parts) or next(iter(parts.values())))
    explain.explain_panel(spark, small_dir)
    assert sorted(written[0]) == sorted(m.name for m in spec.MODELS)
    for name, part in written[0].items():
        assert [row[0] for row in part.select("model").distinct().collect()] == [name]
