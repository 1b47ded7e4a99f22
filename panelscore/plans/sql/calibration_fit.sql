-- needs: model_rows
SELECT model, count(*) AS n,
    CASE WHEN count(*) > 2 AND var_pop(p) > 0 THEN covar_pop(p, y) / var_pop(p) END AS slope,
    CASE WHEN count(*) > 2 AND var_pop(p) > 0 THEN avg(y) - covar_pop(p, y) / var_pop(p) * avg(p) END AS intercept
FROM model_rows WHERE y IS NOT NULL AND p IS NOT NULL
GROUP BY model
