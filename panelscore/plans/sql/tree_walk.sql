-- needs: complete_rows, feature_values
SELECT c._rid, t.model, t.tree_id, 0 AS node_id
FROM complete_rows c CROSS JOIN (SELECT DISTINCT model, tree_id FROM tree_nodes) t
UNION ALL
SELECT w._rid, w.model, w.tree_id,
    CASE WHEN f.fval IS NOT NULL AND n.threshold IS NOT NULL AND f.fval <= n.threshold THEN n.left_id ELSE n.right_id END
FROM tree_walk w
JOIN tree_nodes n ON n.model = w.model AND n.tree_id = w.tree_id AND n.node_id = w.node_id
LEFT JOIN feature_values f ON f._rid = w._rid AND f.feature = n.feature
WHERE n.left_id IS NOT NULL OR n.right_id IS NOT NULL
