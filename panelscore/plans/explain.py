"""Jobs that explain the ensemble scores with per-feature Shapley contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import spec
from ..functions.columns import asc_nulls_first, asc_nulls_last, desc_timestamp, round_half_even, with_one_row
from ..operators import attribution, report, train
from ..operators.boost import BoostSettings
from ..operators.ensemble import phi_column
from ..workspace import publish_parts, read_table
from . import stages, training

EXPLAIN_COLUMNS = ("model", "feature", "value", "phi", "base_value", "prediction")
GRADE_PASS_THROUGH = (
    "id",
    "year",
    "name",
    "team",
    "age",
    "pa",
    "swings_competitive",
    "batted_ball_events",
    *spec.INDEX_COLUMNS,
)
GRADE_COLUMNS = tuple(f"{f}_grade" for f in spec.FEATURES) + tuple(f"{f}_importance_pct" for f in spec.FEATURES)


def explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide attributions of every complete clean row for all three ensembles (a stage)."""
    ens = stages.ensemble(spark, data_dir)

    def build():
        rows = stages.scored(spark, data_dir).select(
            "row_id", *spec.ROW_KEY, *spec.FEATURES, *spec.PREDICTION_COLUMNS
        )
        return attribution.explain_wide(rows, ens)

    return stages.materialise(spark, data_dir, "explained", build)


def explain_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long attribution rows for every complete clean row and model; written by model."""
    ens = stages.ensemble(spark, data_dir)
    wide = explained(spark, data_dir)
    parts = {m: attribution.explain_long(wide, ens, spec.ROW_KEY, [m]).select(*spec.ROW_KEY, *EXPLAIN_COLUMNS) for m in ens.models}
    return publish_parts(parts, data_dir, "attributions", "model")


def _long(spark: SparkSession, data_dir: str) -> DataFrame:
    ens = stages.ensemble(spark, data_dir)
    return attribution.explain_long(explained(spark, data_dir), ens, spec.ROW_KEY)


def dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution rows labelled with the feature's display label and group."""
    dims = read_table(spark, data_dir, "feature_dim").select("feature", "label", "feature_group")
    # feature_dim is a fixed dimension of eleven rows.
    joined = _long(spark, data_dir).join(F.broadcast(dims), "feature", "left")
    return joined.select(
        *spec.ROW_KEY,
        *EXPLAIN_COLUMNS,
        F.coalesce(F.col("label"), F.col("feature")).alias("label"),
        "feature_group",
    )


def attribution_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """abs(phi) and each feature's share of the row's total, largest first."""
    return attribution.shares(explained(spark, data_dir), spec.ROW_KEY, list(spec.INDEX_COLUMNS))


def top_attributions(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The k largest contributions per row and model, with display labels."""
    dims = read_table(spark, data_dir, "feature_dim").select("feature", "label")
    top = attribution.top_features(explained(spark, data_dir), spec.ROW_KEY, list(spec.INDEX_COLUMNS), k)
    # feature_dim is a fixed dimension of eleven rows.
    return top.join(F.broadcast(dims), "feature", "left").select(
        *spec.ROW_KEY,
        "model",
        "rank",
        "feature",
        F.coalesce(F.col("label"), F.col("feature")).alias("label"),
        "value",
        "phi",
    )


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean abs(phi) per model and feature over every training row of that model."""
    wide = explained(spark, data_dir)
    aggs = []
    for m in spec.MODELS:
        eligible = F.col(m.prediction).isNotNull()
        aggs.append(F.count(F.when(eligible, F.lit(1))).alias(f"n_{m.name}"))
        for i, f in enumerate(spec.FEATURES):
            aggs.append(F.avg(F.when(eligible, F.abs(F.col(phi_column(m.name))[i]))).alias(f"{m.name}|{f}"))
    one = wide.agg(*aggs)
    rows = [
        F.struct(
            F.lit(m.name).alias("model"),
            F.lit(f).alias("feature"),
            F.col(f"n_{m.name}").alias("n"),
            F.col(f"`{m.name}|{f}`").alias("mean_abs_phi"),
        )
        for m in spec.MODELS
        for f in spec.FEATURES
    ]
    long = one.select(F.inline(F.array(*rows)))
    # 33 rows: a window over one tiny partition per model.
    w = Window.partitionBy("model").orderBy(F.col("mean_abs_phi").desc_nulls_last(), F.col("feature"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def attribution_index_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions in index points: 10 * phi / the model's prediction SD."""
    scored = stages.scored(spark, data_dir)
    sds = scored.agg(*[F.stddev_samp(m.prediction).alias(f"sd_{m.name}") for m in spec.MODELS])
    long = _long(spark, data_dir)
    # One row of SDs: a bounded broadcast.
    joined = with_one_row(long, sds)
    sd = F.coalesce(*[F.when(F.col("model") == m.name, F.col(f"sd_{m.name}")) for m in spec.MODELS])
    return joined.select(*spec.ROW_KEY, "model", "feature", "phi", F.try_divide(F.lit(10.0) * F.col("phi"), sd).alias("points"))


def _enriched_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    ens = stages.ensemble(spark, data_dir)

    def build():
        return attribution.explain_wide(stages.enriched(spark, data_dir), ens, ["swing_index"])

    return stages.materialise(spark, data_dir, "enriched_explained", build)


def grade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enriched row: a 20-80 grade and an importance share for each feature."""
    graded = attribution.grade_columns(_enriched_explained(spark, data_dir), "swing_index")
    return graded.select(*GRADE_PASS_THROUGH, *GRADE_COLUMNS)


def attribution_leaderboard(
    spark: SparkSession,
    data_dir: str,
    season: int | None = None,
    age_range=None,
    swing_range=None,
    pattern: str = "",
) -> DataFrame:
    """The grade profile filtered and sorted like the leaderboard, with display rounding."""
    profile = grade_profile(spark, data_dir)
    order = [F.col("swing_index").desc_nulls_last(), F.col("id").asc()]
    board = report.leaderboard(profile, season, "swing_index", age_range, swing_range, pattern, order=order)
    rounded = {c: round_half_even(c, 1) for c in GRADE_COLUMNS}
    rounded.update({c: round_half_even(c, 2) for c in ("age", *spec.INDEX_COLUMNS)})
    return board.withColumns(rounded).select("row_num", *GRADE_PASS_THROUGH, *GRADE_COLUMNS)


def attribution_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's contribution to the first index per hitter and season, with its group."""
    wide = _enriched_explained(spark, data_dir)
    order = F.struct(
        desc_timestamp("loaded_at", "t"),
        *asc_nulls_first("side", "side"),
        *asc_nulls_last("swing_index", "swing_index"),
        *asc_nulls_last("contact_index", "contact_index"),
        *asc_nulls_last("power_index", "power_index"),
        F.col("row_id").alias("row_id"),
        F.col(phi_column("swing_index")).alias("phi"),
    )
    chosen = wide.groupBy("id", "year").agg(F.min(order).getField("phi").alias("phi"))
    dims = read_table(spark, data_dir, "feature_dim").select("feature", "feature_group")
    long = chosen.select(
        "id",
        "year",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.coalesce(F.col("phi")[i], F.lit(0.0)).alias("phi"))
                    for i, f in enumerate(spec.FEATURES)
                ]
            )
        ),
    )
    # feature_dim is a fixed dimension of eleven rows.
    return long.join(F.broadcast(dims), "feature", "left").select("id", "year", "feature_group", "feature", "phi")


def explain_trained_models(
    spark: SparkSession, data_dir: str, settings: BoostSettings = BoostSettings()
) -> DataFrame:
    """Shapley contributions of the trained models, for each model's training rows; written by model."""
    ens = training.trained(spark, data_dir, settings)
    clean = stages.clean(spark, data_dir)
    parts = {}
    for m in spec.MODELS:
        rows = train.training_rows(clean, m).select(*spec.ROW_KEY, *spec.FEATURES)
        long = attribution.explain_long(attribution.explain_wide(rows, ens, [m.name]), ens, spec.ROW_KEY, [m.name])
        parts[m.name] = long.select(*spec.ROW_KEY, *EXPLAIN_COLUMNS)
    return publish_parts(parts, data_dir, "attributions_trained", "model")
