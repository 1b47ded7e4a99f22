-- needs: index_means
SELECT score, year_a, year_b, n,
    CASE WHEN ok THEN c END AS corr, CASE WHEN ok THEN c * c END AS r2,
    CASE WHEN ok THEN s END AS slope, CASE WHEN ok THEN mb - s * ma END AS intercept
FROM (
    SELECT a.score, a.year AS year_a, b.year AS year_b, count(*) AS n,
        count(*) >= 3 AND var_samp(a.v) > 0 AND var_samp(b.v) > 0 AS ok,
        covar_samp(a.v, b.v) / sqrt(var_samp(a.v) * var_samp(b.v)) AS c,
        covar_samp(a.v, b.v) / var_samp(a.v) AS s, avg(a.v) AS ma, avg(b.v) AS mb
    FROM index_means a JOIN index_means b ON a.score = b.score AND a.id = b.id AND a.year < b.year
    GROUP BY a.score, a.year, b.year) AS p
