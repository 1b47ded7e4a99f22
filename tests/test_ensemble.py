"""Node-table scoring and exact Shapley values against a brute-force definition."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from panelscore import spec
from panelscore.operators.ensemble import Ensemble, Node, Tree, load_ensemble, shap_matrix, with_predictions, with_shap


def expected_value(tree: Tree, x, known, node_id=0):
    node = tree.nodes[node_id]
    if node.is_leaf:
        return node.value
    f = FEATURES_IDX[node.feature]
    go_left = x[f] <= node.threshold
    if f in known:
        return expected_value(tree, x, known, node.left if go_left else node.right)
    left, right = tree.nodes[node.left], tree.nodes[node.right]
    return (left.cover * expected_value(tree, x, known, node.left) + right.cover * expected_value(tree, x, known, node.right)) / node.cover


FEATURES_IDX = {f: i for i, f in enumerate(spec.FEATURES)}


def brute_force(tree: Tree, x):
    used = sorted({FEATURES_IDX[n.feature] for n in tree.nodes.values() if not n.is_leaf})
    phi = np.zeros(len(spec.FEATURES))
    d = len(used)
    for i in used:
        others = [j for j in used if j != i]
        for k in range(d):
            for subset in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d)
                s = set(subset)
                phi[i] += w * (expected_value(tree, x, s | {i}) - expected_value(tree, x, s))
    return phi


def golden_tree():
    nodes = {
        0: Node(spec.FEATURES[0], 0.5, 1, 2, None, 100.0),
        1: Node(None, None, None, None, 0.0, 60.0),
        2: Node(spec.FEATURES[1], 0.5, 3, 4, None, 40.0),
        3: Node(None, None, None, None, 10.0, 30.0),
        4: Node(None, None, None, None, 20.0, 10.0),
    }
    return Tree(1, nodes)


def test_golden_shapley_values():
    ens = Ensemble({"m": [golden_tree()]})
    assert math.isclose(ens.base_value("m"), 5.0)
    x = np.zeros((4, 11))
    x[:, 0] = [0, 0, 1, 1]
    x[:, 1] = [0, 1, 0, 1]
    phi, predicted = shap_matrix(ens.leaves("m"), x, 11)
    assert np.allclose(phi[:, 0], [-4.5, -6.5, 6.75, 9.75])
    assert np.allclose(phi[:, 1], [-0.5, 1.5, -1.75, 5.25])
    assert np.allclose(phi[:, 2:], 0)


def random_tree(rnd: random.Random, depth: int, tid: int) -> Tree:
    nodes = {}
    counter = itertools.count()

    def grow(level, cover):
        nid = next(counter)
        if level == depth or rnd.random() < 0.2:
            nodes[nid] = Node(None, None, None, None, rnd.uniform(-1, 1), cover)
            return nid
        f = spec.FEATURES[rnd.randrange(3)]  # few features, so paths repeat them
        share = rnd.uniform(0.2, 0.8)
        nodes[nid] = Node(f, rnd.uniform(-1, 1), None, None, None, cover)
        left = grow(level + 1, cover * share)
        right = grow(level + 1, cover * (1 - share))
        nodes[nid].left, nodes[nid].right = left, right
        return nid

    grow(0, 100.0)
    return Tree(tid, nodes)


def test_kernel_equals_brute_force_on_random_trees():
    rnd = random.Random(11)
    trees = [random_tree(rnd, 4, t) for t in range(6)]
    ens = Ensemble({"m": trees})
    x = np.array([[rnd.uniform(-1.5, 1.5) for _ in range(11)] for _ in range(25)])
    phi, predicted = shap_matrix(ens.leaves("m"), x, 11)
    for r in range(len(x)):
        want = sum(brute_force(t, x[r]) for t in trees)
        assert np.allclose(phi[r], want, atol=1e-12)
        pred = sum(expected_value(t, x[r], set(range(11))) for t in trees)
        assert math.isclose(ens.base_value("m") + phi[r].sum(), pred, abs_tol=1e-12)
        assert math.isclose(predicted[r], pred, abs_tol=1e-12)


def test_fixed_ensembles_are_additive_on_the_panel(spark, data_dir):
    ens = load_ensemble(spark.read.parquet(f"{data_dir}/tree_nodes.parquet"))
    rows = spark.read.parquet(f"{data_dir}/swing_panel.parquet").select(*spec.FEATURES).dropna().limit(300)
    rows = rows.where(" AND ".join(f"NOT isnan({f}) AND abs({f}) != double('inf')" for f in spec.FEATURES))
    wide = with_predictions(with_shap(rows, ens), ens, {m: f"p_{m}" for m in ens.models}).collect()
    assert wide
    for r in wide:
        for m in ens.models:
            assert math.isclose(ens.base_value(m) + sum(r[f"phi_{m}"]), r[f"p_{m}"], abs_tol=1e-9)
            assert r[f"pred_{m}"] == r[f"p_{m}"]


def test_predictions_match_tree_walk(spark, data_dir):
    nodes = spark.read.parquet(f"{data_dir}/tree_nodes.parquet")
    ens = load_ensemble(nodes)
    rnd = random.Random(5)
    pts = [tuple(rnd.uniform(-10, 80) for _ in range(11)) for _ in range(50)]
    df = spark.createDataFrame(pts, ", ".join(f"{f} double" for f in spec.FEATURES))
    got = [r["p"] for r in with_predictions(df, ens, {"swing_index": "p"}).collect()]
    for p, g in zip(pts, got):
        want = sum(expected_value(t, p, set(range(11))) for t in ens.trees["swing_index"])
        assert math.isclose(g, want, abs_tol=1e-12)


def test_broken_trees_stay_additive(spark, odd_dir):
    ens = load_ensemble(spark.read.parquet(f"{odd_dir}/tree_nodes.parquet"))
    rnd = random.Random(8)
    pts = [tuple(rnd.uniform(-10, 80) for _ in range(11)) for _ in range(40)]
    df = spark.createDataFrame(pts, ", ".join(f"{f} double" for f in spec.FEATURES))
    wide = with_predictions(with_shap(df, ens), ens, {m: f"p_{m}" for m in ens.models}).collect()
    for r in wide:
        for m in ens.models:
            assert math.isclose(ens.base_value(m) + sum(r[f"phi_{m}"]), r[f"p_{m}"], abs_tol=1e-9)
            assert r[f"pred_{m}"] == r[f"p_{m}"]


def test_explain_panel_matches_brute_force_on_panel_rows(spark, small_dir):
    from panelscore.plans import explain

    ens = load_ensemble(spark.read.parquet(f"{small_dir}/tree_nodes.parquet"))
    long = explain.explain_panel(spark, small_dir)
    sample = long.select("id", "year", "side", "loaded_at").distinct().orderBy("id", "year", "loaded_at").limit(15)
    rows = long.join(sample, ["id", "year", "side", "loaded_at"], "left_semi").collect()
    by_row = {}
    for r in rows:
        key = (r["id"], r["year"], r["side"], r["loaded_at"], r["model"])
        by_row.setdefault(key, {})[r["feature"]] = (r["value"], r["phi"], r["base_value"], r["prediction"])
    assert by_row
    for (_, _, _, _, model), feats in by_row.items():
        x = [feats[f][0] for f in spec.FEATURES]
        want = sum(brute_force(t, x) for t in ens.trees[model])
        got = [feats[f][1] for f in spec.FEATURES]
        assert np.allclose(got, want, atol=1e-12)
        base, pred = feats[spec.FEATURES[0]][2], feats[spec.FEATURES[0]][3]
        assert math.isclose(base, ens.base_value(model), abs_tol=1e-12)
        assert math.isclose(pred, sum(expected_value(t, x, set(range(11))) for t in ens.trees[model]), abs_tol=1e-12)
