-- needs: pair_rows, all_z
SELECT p.pair_id,
    CASE WHEN list_dot_product(a.z, a.z) = 0 OR list_dot_product(b.z, b.z) = 0 THEN 0.0
         ELSE list_dot_product(a.z, b.z) / (sqrt(list_dot_product(a.z, a.z)) * sqrt(list_dot_product(b.z, b.z)) + 1e-12) END AS similarity
FROM pair_rows p JOIN all_z a ON a._row = p.row_a JOIN all_z b ON b._row = p.row_b
