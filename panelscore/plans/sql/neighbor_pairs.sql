-- needs: season_z
SELECT * FROM (
    SELECT q._row AS q_row, c._row AS c_row, c.id AS neighbor_id, c.year AS neighbor_year, c.side AS neighbor_side,
        c.loaded_at AS neighbor_loaded_at,
        CASE WHEN list_dot_product(q.z, q.z) = 0 OR list_dot_product(c.z, c.z) = 0 THEN 0.0
             ELSE list_dot_product(q.z, c.z) / (sqrt(list_dot_product(q.z, q.z)) * sqrt(list_dot_product(c.z, c.z))) END AS cosine
    FROM season_z q JOIN season_z c ON c.year = q.year AND c._row <> q._row) AS p
QUALIFY row_number() OVER (PARTITION BY q_row ORDER BY round_even(cosine, 9) DESC, neighbor_id,
                           neighbor_side NULLS FIRST, neighbor_loaded_at) <= 10
