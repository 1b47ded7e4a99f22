"""Per-row Shapley attributions and the summaries built on them.

The wide form keeps one row per input row with a ``phi_<model>`` array in
feature order; the long form has one row per input row, model and feature.
Summaries that need a row's total (shares, top features) are computed on the
wide arrays, so no long row ever has to be grouped back to its row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import spec
from ..functions.columns import null_safe_clamp, with_one_row
from .ensemble import Ensemble, phi_column, with_shap


def explain_wide(df: DataFrame, ensemble: Ensemble, models: Sequence[str] | None = None) -> DataFrame:
    """Rows with ``phi_<model>`` arrays and ``pred_<model>`` (sum of reached leaves)."""
    return with_shap(df, ensemble, list(models or ensemble.models))


def explain_long(
    wide: DataFrame, ensemble: Ensemble, keys: Sequence[str], models: Sequence[str] | None = None
) -> DataFrame:
    """One row per input row, model and feature: value, phi, base value and prediction."""
    models = list(models or ensemble.models)
    features = ensemble.features
    items = []
    for m in models:
        base = F.lit(ensemble.base_value(m))
        for i, f in enumerate(features):
            items.append(
                F.struct(
                    F.lit(m).alias("model"),
                    F.lit(f).alias("feature"),
                    F.col(f).cast("double").alias("value"),
                    F.col(phi_column(m))[i].alias("phi"),
                    base.alias("base_value"),
                    F.col(f"pred_{m}").alias("prediction"),
                )
            )
    return wide.select(*keys, F.inline(F.array(*items)))


def _feature_structs(model: str, features: Sequence[str]) -> list[Column]:
    phi = F.col(phi_column(model))
    return [
        F.struct(
            (-F.abs(phi[i])).alias("neg_abs"),
            F.lit(i).alias("position"),
            F.lit(f).alias("feature"),
            F.col(f).cast("double").alias("value"),
            phi[i].alias("phi"),
        )
        for i, f in enumerate(features)
    ]


def shares(wide: DataFrame, keys: Sequence[str], models: Sequence[str], features=spec.FEATURES) -> DataFrame:
    """Per row, model and feature: abs(phi), its share of the row's total and its order.

    Order is by abs(phi) descending, ties by feature name; a zero total is
    replaced by 1, so an all-zero row has all shares 0.
    """
    by_name = np.array(sorted(range(len(features)), key=lambda i: features[i]), np.int32)

    @F.arrow_udf("array<int>")
    def largest_first(phi: pa.Array) -> pa.Array:
        """Feature positions of each row by abs(phi) descending."""
        sizes = np.abs(phi.flatten().to_numpy().reshape(len(phi), -1))[:, by_name]
        order = by_name[np.argsort(-sizes, axis=1, kind="stable")]
        return pa.ListArray.from_arrays(np.arange(0, order.size + 1, len(by_name), dtype=np.int32), order.ravel())

    names, values = F.array(*[F.lit(f) for f in features]), F.array(*[F.col(f).cast("double") for f in features])
    parts = []
    for m in models:
        phi = F.col(phi_column(m))
        total = sum((F.abs(phi[i]) for i in range(len(features))), F.lit(0.0))
        # Values and totals stand before the explode, which would have them computed anew for every feature.
        rows = wide.select(*keys, values.alias("_values"), phi.alias("_phi"), F.when(total == 0, F.lit(1.0)).otherwise(total).alias("_total"), largest_first(phi).alias("_order"))
        long = rows.select(*keys, "_values", "_phi", "_total", F.posexplode("_order").alias("_rank", "_at"))
        size = F.abs(F.get("_phi", "_at"))
        parts.append(
            long.select(
                *keys,
                F.lit(m).alias("model"),
                F.get(names, "_at").alias("feature"),
                F.get("_values", "_at").alias("value"),
                F.get("_phi", "_at").alias("phi"),
                size.alias("abs_phi"),
                (size / F.col("_total")).alias("share"),
                (F.col("_rank") + 1).cast("int").alias("order"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_features(wide: DataFrame, keys: Sequence[str], models: Sequence[str], k: int, features=spec.FEATURES) -> DataFrame:
    """The ``k`` features with the largest abs(phi) per row and model, ties by feature position."""
    parts = []
    for m in models:
        ordered = F.slice(F.array_sort(F.array(*_feature_structs(m, features))), 1, k)
        parts.append(
            wide.select(*keys, F.lit(m).alias("model"), F.posexplode(ordered).alias("pos", "e")).select(
                *keys,
                "model",
                (F.col("pos") + 1).cast("int").alias("rank"),
                "e.feature",
                "e.value",
                "e.phi",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grade_columns(wide: DataFrame, model: str, features=spec.FEATURES) -> DataFrame:
    """``<feature>_grade`` (20 to 80 around 50) and ``<feature>_importance_pct`` per row.

    A grade is ``50 + 10 * (phi - mean) / sd`` with the mean and sample SD of
    that feature's phi over all rows, clamped to [20, 80], and 50 when the SD
    is 0 or null. The importance is 100 * abs(phi) over the row's total
    abs(phi), a zero total counting as 1.
    """
    phi = F.col(phi_column(model))
    with_phi = wide.withColumns({f"_phi_{f}": phi[i] for i, f in enumerate(features)})
    aggs = []
    for f in features:
        aggs += [F.avg(f"_phi_{f}").alias(f"_gm_{f}"), F.stddev_samp(f"_phi_{f}").alias(f"_gs_{f}")]
    # One row of statistics: a bounded broadcast.
    joined = with_one_row(with_phi, with_phi.agg(*aggs))
    total = sum((F.abs(F.col(f"_phi_{f}")) for f in features), F.lit(0.0))
    cols = {}
    for f in features:
        sd = F.col(f"_gs_{f}")
        raw = F.lit(50.0) + F.lit(10.0) * (F.col(f"_phi_{f}") - F.col(f"_gm_{f}")) / sd
        cols[f"{f}_grade"] = F.when(sd.isNull() | (sd == 0), F.lit(50.0)).otherwise(null_safe_clamp(raw, 20.0, 80.0))
    for f in features:
        cols[f"{f}_importance_pct"] = F.lit(100.0) * F.abs(F.col(f"_phi_{f}")) / F.when(total == 0, F.lit(1.0)).otherwise(total)
    out = joined.withColumns(cols)
    helper = [c for c in out.columns if c.startswith(("_phi_", "_gm_", "_gs_"))]
    return out.drop(*helper)
