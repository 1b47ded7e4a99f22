-- needs: scored
SELECT 'swing_index' AS model, est_woba AS y, xwoba_pred AS p, pa AS volume FROM scored
UNION ALL SELECT 'contact_index', est_ba, xba_pred, bip FROM scored
UNION ALL SELECT 'power_index', est_slg, xslg_pred, bip FROM scored
