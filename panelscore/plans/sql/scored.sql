-- needs: scored_rows
SELECT s.*,
    100 + 10 * (xwoba_pred - avg(xwoba_pred) OVER ()) / stddev_samp(xwoba_pred) OVER () AS swing_index,
    100 + 10 * (xba_pred - avg(xba_pred) OVER ()) / stddev_samp(xba_pred) OVER () AS contact_index,
    100 + 10 * (xslg_pred - avg(xslg_pred) OVER ()) / stddev_samp(xslg_pred) OVER () AS power_index
FROM scored_rows s
