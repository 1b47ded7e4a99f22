-- needs: gap_filled
SELECT * EXCLUDE (team), CASE WHEN team IN ('- - -', '---', '--', '-', '') THEN 'TOT' ELSE team END AS team
FROM gap_filled
WHERE team IS NOT NULL AND age IS NOT NULL AND name IS NOT NULL
