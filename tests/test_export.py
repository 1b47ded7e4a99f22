"""Scoring of tables with other column names or absent features."""

import pytest
from pyspark.sql import functions as F

from panelscore import spec
from panelscore.plans import scoring, stages
from panelscore.sources.export import find_columns

ALIASES = {"season": "year", "speed": "avg_bat_speed"}


def test_names_beat_aliases_and_case_is_ignored(spark):
    df = spark.createDataFrame([], "SEASON int, Year int, Speed double, ID long")
    assert find_columns(df, ("id", "year", "avg_bat_speed", "bip"), ALIASES) == {"id": "ID", "year": "Year", "avg_bat_speed": "Speed"}


def test_missing_and_ambiguous_columns_are_named(spark):
    df = spark.createDataFrame([], "id long, season int, Season int, SEASON int")
    with pytest.raises(ValueError, match="bip, pa$"):
        find_columns(df, ("id", "pa", "bip"), {}, ("id", "pa", "bip"))
    assert find_columns(df, ("year",), ALIASES) == {"year": "season"}
    with pytest.raises(ValueError, match="SEASON"):
        find_columns(df.select(F.lit(1).alias("Season"), F.lit(2).alias("SEASON")), ("year",), ALIASES)


def test_order_and_case_change_nothing(spark, small_dir):
    clean, ensemble = stages.clean(spark, small_dir), stages.ensemble(spark, small_dir)
    export = clean.withColumnsRenamed({"year": "Season", "avg_bat_speed": "SPEED"}).drop("avg_foot_sep")
    turned = export.select(*[F.col(c).alias(c.swapcase()) for c in reversed(export.columns)])
    first, second = (sorted(map(repr, scoring.score_export(table, ensemble, ALIASES).collect())) for table in (export, turned))
    assert first == second and len(first) == clean.count()


def test_unknown_values_take_the_mean_and_absent_features_zero(spark, small_dir):
    ensemble = stages.ensemble(spark, small_dir)
    rows = [(1, 2024, 10, 5, 70.0, None), (2, 2024, None, 5, None, None), (2, 2024, None, 5, float("nan"), None)]
    export = spark.createDataFrame(rows, "id long, year int, pa long, bip long, speed double, swing_tilt double")
    got = scoring.score_export(export, ensemble, ALIASES).collect()
    assert [r.n_imputed for r in got] == [1, 2, 2]
    assert all(r.absent_features == sorted(set(spec.FEATURES) - {"avg_bat_speed", "swing_tilt"}) for r in got)
    assert len({tuple(r[c] for c in spec.PREDICTION_COLUMNS) for r in got}) == 1
    assert scoring.score_export(export.select("id", "year", "pa", "bip"), ensemble, {}).count() == 3
