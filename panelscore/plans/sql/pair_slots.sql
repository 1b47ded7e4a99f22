-- needs: best_rows
SELECT s.pair_id, s.slot, b.*
FROM (SELECT pair_id, 'a' AS slot, id_a AS rid, season_a AS rs FROM pair_requests
      UNION ALL SELECT pair_id, 'b', id_b, season_b FROM pair_requests) s
JOIN (SELECT id, max(year) AS latest FROM best_rows GROUP BY id) l ON l.id = s.rid
JOIN best_rows b ON b.id = s.rid
 AND b.year = CASE WHEN EXISTS (SELECT 1 FROM best_rows e WHERE e.id = s.rid AND e.year = s.rs)
                   THEN s.rs ELSE l.latest END
