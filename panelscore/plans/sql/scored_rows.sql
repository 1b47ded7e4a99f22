-- needs: complete_rows, ensemble_predictions
SELECT c.*,
    CASE WHEN c.est_woba IS NOT NULL AND c.pa IS NOT NULL THEN p.xwoba_pred END AS xwoba_pred,
    CASE WHEN c.est_ba IS NOT NULL AND c.bip IS NOT NULL THEN p.xba_pred END AS xba_pred,
    CASE WHEN c.est_slg IS NOT NULL AND c.bip IS NOT NULL THEN p.xslg_pred END AS xslg_pred
FROM complete_rows c JOIN ensemble_predictions p USING (_rid)
