"""Scoring the clean panel with a node-table ensemble and rescaling to indices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import spec
from ..sources.panel import complete_features
from ..workspace import checkpoint_dir
from .ensemble import Ensemble, with_predictions
from .scale import plus_scale


def predict(df: DataFrame, ensemble: Ensemble, models=spec.MODELS) -> DataFrame:
    """Add every model's prediction, whether or not its target is known."""
    return with_predictions(df, ensemble, {m.name: m.prediction for m in models})


def score_with_ensemble(clean: DataFrame, ensemble: Ensemble, models=spec.MODELS) -> DataFrame:
    """Predictions for training-eligible rows and indices pooled over all seasons.

    Rows need all eleven features. A model's prediction is null where its
    target or weight is null, matching the rows the model is fitted on.
    """
    known = {
        m.prediction: F.when(F.col(m.target).isNotNull() & F.col(m.weight_column).isNotNull(), F.col(m.prediction))
        for m in models
    }
    checkpoint_dir(clean.sparkSession)
    # Saved, as the indices' means and deviations need all predictions first.
    predicted = predict(complete_features(clean), ensemble, models).withColumns(known).checkpoint()
    return plus_scale(predicted, [(m.prediction, m.name) for m in models])
