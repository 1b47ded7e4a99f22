-- needs: best_rows
SELECT r.request_id, b.*
FROM card_requests r
JOIN (SELECT id, max(year) AS latest FROM best_rows GROUP BY id) l ON l.id = r.id
JOIN best_rows b ON b.id = r.id
 AND b.year = CASE WHEN EXISTS (SELECT 1 FROM best_rows e WHERE e.id = r.id AND e.year = r.season)
                   THEN r.season ELSE l.latest END
