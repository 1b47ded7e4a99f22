-- needs: entity_filled_expand
SELECT * EXCLUDE (team), CASE WHEN team IN ('- - -', '---', '--', '-', '') THEN 'TOT' ELSE team END AS team
FROM entity_filled_expand
