-- needs: enriched
SELECT row_number() OVER (ORDER BY swing_index DESC NULLS LAST, id, side NULLS FIRST, loaded_at,
                          name, team, age, swings_competitive, contact_index, power_index) AS row_num,
    id, year, name, team, age, swings_competitive, swing_index, contact_index, power_index
FROM enriched, (SELECT trunc(min(age)) AS a0, trunc(max(age)) AS a1,
                       min(swings_competitive) AS s0, max(swings_competitive) AS s1,
                       coalesce(max(year) FILTER (WHERE year = 2025), max(year)) AS season FROM enriched) AS b
WHERE year = b.season AND age BETWEEN b.a0 AND b.a1 AND swings_competitive BETWEEN b.s0 AND b.s1
