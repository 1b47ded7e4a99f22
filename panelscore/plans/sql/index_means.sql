-- needs: scored
SELECT score, id, year, avg(v) AS v FROM (
    SELECT 'swing_index' AS score, id, year, swing_index AS v FROM scored
    UNION ALL SELECT 'contact_index', id, year, contact_index FROM scored
    UNION ALL SELECT 'power_index', id, year, power_index FROM scored) AS u
WHERE v IS NOT NULL
GROUP BY score, id, year
