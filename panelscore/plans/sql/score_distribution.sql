-- needs: scored
SELECT score, year, CAST(floor((v - 100) / 10.0) AS BIGINT) AS band, count(*) AS n FROM (
    SELECT 'swing_index' AS score, year, swing_index AS v FROM scored
    UNION ALL SELECT 'contact_index', year, contact_index FROM scored
    UNION ALL SELECT 'power_index', year, power_index FROM scored) AS u
WHERE v IS NOT NULL
GROUP BY ALL
