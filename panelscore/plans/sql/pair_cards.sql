-- needs: pair_slots, row_ranks
SELECT s.pair_id, s.slot, s.id, s.year, s.age, s.team, s.swing_index, s.contact_index, s.power_index,
    CASE WHEN r.swing_index IS NULL THEN r.cohort_size + 1 ELSE r.swing_rank_ END AS swing_rank,
    CASE WHEN r.contact_index IS NULL THEN r.cohort_size + 1 ELSE r.contact_rank_ END AS contact_rank,
    CASE WHEN r.power_index IS NULL THEN r.cohort_size + 1 ELSE r.power_rank_ END AS power_rank,
    r.cohort_size
FROM pair_slots s JOIN row_ranks r USING (_row)
