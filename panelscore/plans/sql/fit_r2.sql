-- needs: model_rows
SELECT model, count(*) AS n,
    CASE WHEN sum((y - ybar) * (y - ybar)) <> 0 THEN 1 - sum((y - p) * (y - p)) / sum((y - ybar) * (y - ybar)) END AS r2,
    CASE WHEN sum(w * (y - ybar_w) * (y - ybar_w)) <> 0
         THEN 1 - sum(w * (y - p) * (y - p)) / sum(w * (y - ybar_w) * (y - ybar_w)) END AS r2_weighted
FROM (SELECT *, avg(y) OVER (PARTITION BY model) AS ybar,
             sum(w * y) OVER (PARTITION BY model) / sum(w) OVER (PARTITION BY model) AS ybar_w
      FROM (SELECT *, sqrt(greatest(volume, 0)) AS w FROM model_rows
            WHERE y IS NOT NULL AND p IS NOT NULL AND volume IS NOT NULL) AS r) AS m
GROUP BY model
