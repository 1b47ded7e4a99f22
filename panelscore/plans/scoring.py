"""Jobs that score the panel with the fixed ensembles and summarise the scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..functions.columns import finite_or_null, round_half_even, with_one_row
from ..operators.ensemble import Ensemble
from ..operators.ranking import top_by_rank
from ..operators.scale import plus_scale
from ..operators.score import predict
from ..sources import panel
from ..sources.export import find_columns
from ..workspace import publish
from . import stages


def score_with_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three ensemble predictions per complete clean row, rescaled to indices; written."""
    return publish(stages.scored(spark, data_dir).select(*spec.SCORED_COLUMNS), data_dir, "scored_panel")


def predict_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the three ensembles for every complete clean row, targets ignored."""
    rows = panel.complete_features(stages.clean(spark, data_dir))
    return predict(rows, stages.ensemble(spark, data_dir)).select(*spec.ROW_KEY, *spec.PREDICTION_COLUMNS)


def plus_scale_index(
    spark: SparkSession, data_dir: str, prediction: str = "xwoba_pred", cohort: str = "all"
) -> DataFrame:
    """Rescale one prediction column to mean 100 and sample SD 10, pooled or per season."""
    preds = predict_ensemble(spark, data_dir)
    by = [] if cohort == "all" else ["year"]
    if cohort not in ("all", "season"):
        raise ValueError("cohort must be 'all' or 'season'")
    scaled = plus_scale(preds.withColumn("prediction", F.col(prediction)), [("prediction", "index")], by)
    return scaled.select(*spec.ROW_KEY, "prediction", "index")


def season_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The best hitters of each season by the first index; ties share a rank and may exceed k rows."""
    rows = stages.scored(spark, data_dir).where(F.col("swing_index").isNotNull())
    scored = rows.select("id", "year", round_half_even("swing_index", 6).alias("score"))
    top = top_by_rank(scored, ["year"], [F.col("score").desc()], k)
    return top.select("id", "year", "score", F.col("rank").cast("long").alias("rank"))


def score_export(export: DataFrame, ensemble: Ensemble, aliases: Mapping[str, str]) -> DataFrame:
    """Predictions of a saved ensemble for a table whose columns may be named differently or be absent.

    ``aliases`` maps other column names to those of the clean panel; case and order don't matter. The
    id, season and weights must be there. Other keys that the table lacks are null. A feature value that is
    unknown takes the mean of the table, 0 if it has none; a feature without a column is 0 in every row.
    ``n_imputed`` counts the unknown values of a row, ``absent_features`` lists the features without a column.
    """
    required = ("id", "year", "pa", "bip")
    types = {field.name: field.dataType for field in panel.CLEAN_SCHEMA}
    keys = (*spec.ROW_KEY, "pa", "bip")
    found = find_columns(export, (*keys, *spec.FEATURES), aliases, required)
    column = lambda name: F.col(f"`{found[name].replace('`', '``')}`").cast(types[name]) if name in found else F.lit(None).cast(types[name])
    rows = export.select(*[column(name).alias(name) for name in keys], *[finite_or_null(column(name)).alias(name) for name in spec.FEATURES])

    present = [name for name in spec.FEATURES if name in found]
    absent = sorted(set(spec.FEATURES) - set(present))
    unknown = sum((F.col(name).isNull().cast("int") for name in present), F.lit(0))
    known = rows.withColumns({"n_imputed": unknown, "absent_features": F.array(*[F.lit(name) for name in absent]).cast("array<string>")})
    if present:
        # One row of means: a bounded broadcast.
        known = with_one_row(known, rows.agg(*[F.avg(name).alias(f"_mean_{name}") for name in present]))
    filled = {name: F.coalesce(name, *([f"_mean_{name}"] if name in found else []), F.lit(0.0)) for name in spec.FEATURES}
    columns = [*keys, "n_imputed", "absent_features"]
    return predict(known.withColumns(filled).select(*columns, *spec.FEATURES), ensemble).select(*columns, *spec.PREDICTION_COLUMNS)
