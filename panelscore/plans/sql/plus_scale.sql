-- needs: complete_rows, ensemble_predictions
SELECT c.id, c.year, c.side, c.loaded_at, p.xwoba_pred AS prediction,
    100 + 10 * (p.xwoba_pred - avg(p.xwoba_pred) OVER ()) / stddev_samp(p.xwoba_pred) OVER () AS index
FROM complete_rows c JOIN ensemble_predictions p USING (_rid)
