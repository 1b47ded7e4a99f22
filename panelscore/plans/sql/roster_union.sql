-- needs: clean
SELECT * FROM (
    SELECT 'batting' AS source, 1 AS priority, IDfg, Season, Name, Team, Age, PA FROM batting_roster
    UNION ALL
    SELECT 'pitching' AS source, 2 AS priority, IDfg, Season, Name, Team, Age, PA FROM pitching_roster
) AS r
WHERE Season IN (SELECT DISTINCT year FROM clean)
