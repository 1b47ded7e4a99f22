-- needs: pair_slots
SELECT a.pair_id, a._row AS row_a, b._row AS row_b, a.year AS year_a, b.year AS year_b,
    least(a.year, b.year) AS year_lo, greatest(a.year, b.year) AS year_hi
FROM pair_slots a JOIN pair_slots b ON a.pair_id = b.pair_id AND a.slot = 'a' AND b.slot = 'b'
