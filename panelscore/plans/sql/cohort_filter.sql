-- needs: enriched
SELECT e.* FROM enriched e, (SELECT trunc(min(age)) AS a0, trunc(max(age)) AS a1,
                                    min(swings_competitive) AS s0, max(swings_competitive) AS s1 FROM enriched) AS b
WHERE e.year IN (2025) AND e.age BETWEEN b.a0 AND b.a1 AND e.swings_competitive BETWEEN b.s0 AND b.s1
