-- needs: complete_rows, ensemble_predictions
SELECT c.id, c.year, c.side, c.loaded_at, p.xwoba_pred, p.xba_pred, p.xslg_pred
FROM complete_rows c JOIN ensemble_predictions p USING (_rid)
