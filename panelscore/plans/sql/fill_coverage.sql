-- needs: id_join, name_fallback, gap_filled, enriched
SELECT 1 AS stage_no, 'id_join' AS stage, count(*) AS n_rows, count(team) AS n_team, count(age) AS n_age FROM id_join
UNION ALL SELECT 2, 'name_fallback', count(*), count(team), count(age) FROM name_fallback
UNION ALL SELECT 3, 'gap_fill', count(*), count(team), count(age) FROM gap_filled
UNION ALL SELECT 4, 'final', count(*), count(team), count(age) FROM enriched
