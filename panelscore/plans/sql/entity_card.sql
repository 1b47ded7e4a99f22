-- needs: card_rows, row_ranks
SELECT c.request_id, c.id, c.year, c.age, c.team, c.swing_index, c.contact_index, c.power_index,
    CASE WHEN r.swing_index IS NULL THEN r.cohort_size + 1 ELSE r.swing_rank_ END AS swing_rank,
    CASE WHEN r.contact_index IS NULL THEN r.cohort_size + 1 ELSE r.contact_rank_ END AS contact_rank,
    CASE WHEN r.power_index IS NULL THEN r.cohort_size + 1 ELSE r.power_rank_ END AS power_rank,
    r.cohort_size
FROM card_rows c JOIN row_ranks r USING (_row)
