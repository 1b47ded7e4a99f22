-- needs: enriched_rows
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, year
        ORDER BY loaded_at DESC, side NULLS FIRST, swing_index NULLS LAST, contact_index NULLS LAST,
                 power_index NULLS LAST, age NULLS LAST, team NULLS LAST, _row) AS _pick
    FROM enriched_rows) AS b
WHERE _pick = 1
