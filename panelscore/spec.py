"""Column roles of the swing panel: features, score models and their targets.

A panel has one row per hitter (``id``), season (``year``) and snapshot load.
Everything downstream refers to these names, so changing a preset means
changing this module only.
"""

from __future__ import annotations

from dataclasses import dataclass

# The eleven model inputs, in model input order.
FEATURES: tuple[str, ...] = (
    "avg_bat_speed",
    "swing_tilt",
    "attack_angle",
    "attack_direction",
    "avg_intercept_y_vs_plate",
    "avg_intercept_y_vs_batter",
    "avg_batter_y_position",
    "avg_batter_x_position",
    "swing_length",
    "avg_foot_sep",
    "avg_stance_angle",
)

# Similarity and comparison use only the first nine features.
SIMILARITY_FEATURES: tuple[str, ...] = FEATURES[:9]

TARGETS: tuple[str, ...] = ("est_woba", "est_ba", "est_slg")

# Team codes that stand for "more than one team" in season rosters.
TEAM_SENTINELS: tuple[str, ...] = ("- - -", "---", "--", "-", "")
MULTI_TEAM = "TOT"

DEFAULT_SEASON = 2025


@dataclass(frozen=True)
class ScoreModel:
    """One boosted-tree score: what it predicts, how rows are weighted, where it lands."""

    name: str
    target: str
    weight_column: str
    prediction: str


MODELS: tuple[ScoreModel, ...] = (
    ScoreModel("swing_index", "est_woba", "pa", "xwoba_pred"),
    ScoreModel("contact_index", "est_ba", "bip", "xba_pred"),
    ScoreModel("power_index", "est_slg", "bip", "xslg_pred"),
)

INDEX_COLUMNS: tuple[str, ...] = tuple(m.name for m in MODELS)
PREDICTION_COLUMNS: tuple[str, ...] = tuple(m.prediction for m in MODELS)


def model(name: str) -> ScoreModel:
    for m in MODELS:
        if m.name == name:
            return m
    raise KeyError(f"unknown score model {name!r}; known: {[m.name for m in MODELS]}")


# Columns of the clean panel, in output order.
CLEAN_COLUMNS: tuple[str, ...] = (
    "id",
    "year",
    "name",
    "side",
    "pa",
    "bip",
    "swings_competitive",
    "batted_ball_events",
    *FEATURES,
    *TARGETS,
    "batter_run_value",
    "loaded_at",
)

SCORED_COLUMNS: tuple[str, ...] = CLEAN_COLUMNS + PREDICTION_COLUMNS + INDEX_COLUMNS
ENRICHED_COLUMNS: tuple[str, ...] = SCORED_COLUMNS + ("team", "age")

# The columns that identify a snapshot row for reporting.
ROW_KEY: tuple[str, ...] = ("id", "year", "side", "loaded_at")
