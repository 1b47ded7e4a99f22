"""Boosted-tree ensembles held as node tables: scoring and exact Shapley attributions.

A node table has one row per ``(model, tree_id, node_id)``: an internal node
names a feature and threshold and sends a row to ``left_id`` when the value is
at most the threshold, else to ``right_id``; a leaf carries ``leaf_value``.
A row goes left only when the feature and threshold are known and the value
is at most the threshold; otherwise it goes right, so a node without a
feature or threshold passes every row to its right child. A missing child or
a leaf without a value gives nothing.
``cover`` is the training weight reaching the node. A model's prediction is
the sum over its trees of the leaf reached from node 0.

Scoring walks the trees over Arrow batches: each node splits the batch's row
numbers in two, so a tree costs a few vectorised steps whatever the number of
trees in the model. Only the model is brought to the driver; its size depends
on how it was trained, not on the rows to score.

Attributions are the exact Shapley values of the game ``v(S)`` = expected tree
output when only the features in ``S`` are known, where a split on an unknown
feature weights both branches by their cover shares (path-dependent TreeSHAP,
Lundberg, Erion and Lee, 2018). Each leaf contributes a product game over the
distinct features on its path. A row matters to a leaf only through which of
these features satisfy the path, so the Shapley values are computed once per
leaf and combination, and rows look them up. They are integrals of polynomials
over the share of known features, which a short Gauss-Legendre sum gives
exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .. import spec

NODE_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_id", T.IntegerType()),
        T.StructField("right_id", T.IntegerType()),
        T.StructField("leaf_value", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
    ]
)
NODE_COLUMNS = tuple(f.name for f in NODE_SCHEMA.fields)


@dataclass
class Node:
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    value: float | None
    cover: float

    @property
    def is_leaf(self) -> bool:
        return self.left is None and self.right is None

    @property
    def is_pass_through(self) -> bool:
        """An internal node that splits on nothing: every row goes right."""
        return not self.is_leaf and (self.feature is None or self.threshold is None)


def child(tree: "Tree", parent: Node, which: str) -> Node:
    """The left or right child; a missing one is an empty leaf holding the rest of the cover."""
    nid = parent.left if which == "left" else parent.right
    other = parent.right if which == "left" else parent.left
    if nid is not None and nid in tree.nodes:
        return tree.nodes[nid]
    sibling = tree.nodes.get(other) if other is not None else None
    rest = parent.cover - (sibling.cover if sibling is not None else 0.0)
    return Node(None, None, None, None, None, max(rest, 0.0))


@dataclass
class Tree:
    tree_id: int
    nodes: dict[int, Node]


@dataclass
class Leaf:
    """One root-to-leaf path, merged by feature."""

    value: float
    features: list[int]  # positions in the feature order
    lo: list[float]  # the path holds when lo < x <= hi for each feature
    hi: list[float]
    zero: list[float]  # product of cover shares along the path, per feature


@dataclass
class Ensemble:
    """The trees of each model plus the ordered feature list they read."""

    trees: dict[str, list[Tree]]
    features: tuple[str, ...] = spec.FEATURES
    _leaves: dict[str, list[Leaf]] = field(default_factory=dict, repr=False)

    @property
    def models(self) -> list[str]:
        return list(self.trees)

    def node_count(self) -> int:
        return sum(len(t.nodes) for ts in self.trees.values() for t in ts)

    def leaves(self, model: str) -> list[Leaf]:
        if model not in self._leaves:
            self._leaves[model] = [leaf for t in self.trees[model] for leaf in _tree_leaves(t, self.features)]
        return self._leaves[model]

    def base_value(self, model: str) -> float:
        """v of the empty set: the cover-weighted mean output, summed over trees."""
        total = 0.0
        for leaf in self.leaves(model):
            total += leaf.value * math.prod(leaf.zero)
        return total


def load_ensemble(nodes: DataFrame, features=spec.FEATURES) -> Ensemble:
    """Bring a node table to the driver as an :class:`Ensemble`."""
    trees: dict[str, dict[int, dict[int, Node]]] = {}
    for r in nodes.select(*NODE_COLUMNS).distinct().collect():
        trees.setdefault(r["model"], {}).setdefault(r["tree_id"], {})[r["node_id"]] = Node(
            r["feature"], r["threshold"], r["left_id"], r["right_id"], r["leaf_value"], r["cover"]
        )
    ordered = {
        m: [Tree(tid, ns) for tid, ns in sorted(by_tree.items())] for m, by_tree in sorted(trees.items())
    }
    return Ensemble(ordered, tuple(features))


def predict_matrix(trees: list[Tree], x, features=spec.FEATURES):
    """Sum of the reached leaves of ``trees``, added in tree order, for the rows of ``x`` (n × features)."""
    import numpy as np

    position = {f: i for i, f in enumerate(features)}
    columns = np.ascontiguousarray(x.T)
    total = np.zeros(x.shape[0])
    everyone = np.arange(x.shape[0])
    for tree in trees:
        pending = [(tree.nodes[0], everyone, 0)] if 0 in tree.nodes else []
        while pending:
            node, rows, depth = pending.pop()
            # A path longer than the tree has nodes can only come from a cycle: it reaches nothing.
            if depth > len(tree.nodes) or not len(rows):
                continue
            if node.is_leaf:
                total[rows] += node.value or 0.0
            elif node.is_pass_through:
                pending.append((child(tree, node, "right"), rows, depth + 1))
            else:
                left = columns[position[node.feature]][rows] <= node.threshold
                pending.append((child(tree, node, "left"), rows[left], depth + 1))
                pending.append((child(tree, node, "right"), rows[~left], depth + 1))
    return total


def _tree_leaves(tree: Tree, features: tuple[str, ...]) -> list[Leaf]:
    position = {f: i for i, f in enumerate(features)}
    out: list[Leaf] = []

    def walk(node: Node, conds: dict[int, list[float]], depth: int = 0):
        if node.is_pass_through and depth <= len(tree.nodes):
            walk(child(tree, node, "right"), conds, depth + 1)
            return
        if node.is_leaf or depth > len(tree.nodes):
            feats = sorted(conds)
            out.append(
                Leaf(
                    float(node.value) if node.is_leaf and node.value is not None and depth <= len(tree.nodes) else 0.0,
                    feats,
                    [conds[f][0] for f in feats],
                    [conds[f][1] for f in feats],
                    [conds[f][2] for f in feats],
                )
            )
            return
        f = position.get(node.feature)
        if f is None:
            raise ValueError(f"tree {tree.tree_id} splits on {node.feature!r}, which is not a model feature")
        thr = float(node.threshold)
        for which in ("left", "right"):
            nxt = child(tree, node, which)
            share = nxt.cover / node.cover if node.cover else 0.0
            lo, hi, zero = conds.get(f, [-math.inf, math.inf, 1.0])
            if which == "left":
                hi = min(hi, thr)
            else:
                lo = max(lo, thr)
            walk(nxt, {**conds, f: [lo, hi, zero * share]}, depth + 1)

    if 0 in tree.nodes:
        walk(tree.nodes[0], {})
    return out


@cache
def _combinations(d: int):
    """All ways in which ``d`` features can satisfy a path, and the quadrature that is exact for them."""
    import numpy as np

    ones = (np.arange(2**d)[:, None] >> np.arange(d)) & 1
    points, weights = np.polynomial.legendre.leggauss((d + 1) // 2)
    return ones.astype(float), (points + 1) / 2, weights / 2


def _leaf_values(leaf: Leaf):
    """Shapley values of one leaf: a row per combination of satisfied features, a column per feature."""
    import numpy as np

    ones, known, weights = _combinations(len(leaf.features))
    zeros = np.asarray(leaf.zero)
    factors = ones[:, :, None] * known + zeros[:, None] * (1 - known)
    others = np.ones_like(factors)
    others[:, 1:] = np.cumprod(factors[:, :-1], axis=1)
    others[:, :-1] *= np.cumprod(factors[:, :0:-1], axis=1)[:, ::-1]
    return leaf.value * (ones - zeros) * (others @ weights)


def shap_matrix(leaves: list[Leaf], x, n_features: int):
    """Exact path-dependent Shapley values (n × features) and predictions for the rows of ``x``."""
    import numpy as np

    columns = np.ascontiguousarray(x.T)
    phi = np.zeros((n_features, x.shape[0]))
    predicted = np.zeros(x.shape[0])
    for leaf in leaves:
        if leaf.value == 0.0:
            continue
        satisfied = np.zeros(x.shape[0], dtype=np.int64)
        for j, f in enumerate(leaf.features):
            satisfied |= ((columns[f] > leaf.lo[j]) & (columns[f] <= leaf.hi[j])).astype(np.int64) << j
        predicted[satisfied == 2 ** len(leaf.features) - 1] += leaf.value
        if leaf.features:
            values = _leaf_values(leaf)
            for j, f in enumerate(leaf.features):
                phi[f] += values[satisfied, j]
    return phi.T, predicted


def phi_column(model: str) -> str:
    return f"phi_{model}"


def _feature_matrix(batch, features):
    """The feature columns of an Arrow batch as an n × features matrix; null is NaN."""
    import numpy as np

    x = np.empty((batch.num_rows, len(features)))
    for j, f in enumerate(features):
        x[:, j] = batch.column(f).to_numpy(zero_copy_only=False).astype(float)
    return x


def _append(batch, added: dict):
    import pyarrow as pa

    return pa.RecordBatch.from_arrays([*batch.columns, *added.values()], names=[*batch.schema.names, *added])


def with_predictions(df: DataFrame, ensemble: Ensemble, columns: dict[str, str]) -> DataFrame:
    """Append each model's prediction under the column that ``columns`` names for it."""
    import pyarrow as pa

    features = ensemble.features
    trees = {column: ensemble.trees.get(model, []) for model, column in columns.items()}

    def kernel(batches):
        for batch in batches:
            x = _feature_matrix(batch, features)
            yield _append(batch, {column: pa.array(predict_matrix(ts, x, features)) for column, ts in trees.items()})

    return df.mapInArrow(kernel, T.StructType([*df.schema.fields, *(T.StructField(c, T.DoubleType()) for c in trees)]))


def with_shap(df: DataFrame, ensemble: Ensemble, models: list[str] | None = None) -> DataFrame:
    """Append per model ``phi_<model>``, the Shapley values in feature order, and ``pred_<model>``.

    Every input column passes through unchanged. Rows must have all model
    features present.
    """
    import numpy as np
    import pyarrow as pa

    models = list(models or ensemble.models)
    features = ensemble.features
    compiled = {m: ensemble.leaves(m) for m in models}

    def kernel(batches):
        for batch in batches:
            x = _feature_matrix(batch, features)
            offsets = pa.array(np.arange(0, x.size + 1, len(features), dtype=np.int32))
            added = {}
            for m in models:
                phi, predicted = shap_matrix(compiled[m], x, len(features))
                added[phi_column(m)] = pa.ListArray.from_arrays(offsets, pa.array(phi.reshape(-1)))
                added[f"pred_{m}"] = pa.array(predicted)
            yield _append(batch, added)

    fields = list(df.schema.fields)
    for m in models:
        fields.append(T.StructField(phi_column(m), T.ArrayType(T.DoubleType(), False)))
        fields.append(T.StructField(f"pred_{m}", T.DoubleType()))
    return df.mapInArrow(kernel, T.StructType(fields))
