-- needs: scored
SELECT id, year, score, rank FROM (
    SELECT id, year, round_even(swing_index, 6) AS score,
        rank() OVER (PARTITION BY year ORDER BY round_even(swing_index, 6) DESC) AS rank
    FROM scored WHERE swing_index IS NOT NULL)
WHERE rank <= 10
