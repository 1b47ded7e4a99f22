-- needs: card_rows, neighbor_pairs
SELECT c.request_id, c._row AS q_row, p.c_row,
    CAST(row_number() OVER (PARTITION BY c.request_id ORDER BY round_even(p.cosine, 9) DESC, p.neighbor_id,
                            p.neighbor_side NULLS FIRST, p.neighbor_loaded_at) AS INTEGER) AS rank,
    p.neighbor_id, p.neighbor_year, p.neighbor_side, p.neighbor_loaded_at, p.cosine,
    least(greatest(p.cosine, 0.0), 1.0) AS shown
FROM card_rows c JOIN neighbor_pairs p ON p.q_row = c._row
