-- needs: enriched_rows
SELECT _row,
    rank() OVER (PARTITION BY year ORDER BY round_even(swing_index, 6) DESC NULLS LAST) AS swing_rank_,
    rank() OVER (PARTITION BY year ORDER BY round_even(contact_index, 6) DESC NULLS LAST) AS contact_rank_,
    rank() OVER (PARTITION BY year ORDER BY round_even(power_index, 6) DESC NULLS LAST) AS power_rank_,
    swing_index, contact_index, power_index,
    count(*) OVER (PARTITION BY year) AS cohort_size
FROM enriched_rows
