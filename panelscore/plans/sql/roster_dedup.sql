-- needs: roster_union
SELECT IDfg, Season, source, Team, Age, PA FROM (
    SELECT *, row_number() OVER (PARTITION BY IDfg, Season
        ORDER BY priority, Team NULLS LAST, Age NULLS LAST, PA NULLS LAST) AS _rn
    FROM roster_union) AS r
WHERE _rn = 1
