-- needs: strict_fallback
SELECT * EXCLUDE (team, age, _o),
    coalesce(team,
        last_value(team IGNORE NULLS) OVER (PARTITION BY id ORDER BY _o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        first_value(team IGNORE NULLS) OVER (PARTITION BY id ORDER BY _o ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS team,
    coalesce(age,
        last_value(age IGNORE NULLS) OVER (PARTITION BY id ORDER BY _o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        first_value(age IGNORE NULLS) OVER (PARTITION BY id ORDER BY _o ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS age
FROM (SELECT *, row_number() OVER (ORDER BY id, year, side NULLS FIRST, loaded_at, team NULLS FIRST, age NULLS FIRST) AS _o
      FROM strict_fallback) AS n
