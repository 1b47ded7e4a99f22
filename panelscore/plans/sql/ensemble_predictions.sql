-- needs: complete_rows, tree_walk
SELECT c._rid,
    coalesce(sum(n.leaf_value ORDER BY w.tree_id) FILTER (WHERE w.model = 'swing_index'), 0.0) AS xwoba_pred,
    coalesce(sum(n.leaf_value ORDER BY w.tree_id) FILTER (WHERE w.model = 'contact_index'), 0.0) AS xba_pred,
    coalesce(sum(n.leaf_value ORDER BY w.tree_id) FILTER (WHERE w.model = 'power_index'), 0.0) AS xslg_pred
FROM complete_rows c
LEFT JOIN tree_walk w ON w._rid = c._rid
LEFT JOIN tree_nodes n ON n.model = w.model AND n.tree_id = w.tree_id AND n.node_id = w.node_id
     AND n.left_id IS NULL AND n.right_id IS NULL
GROUP BY c._rid
