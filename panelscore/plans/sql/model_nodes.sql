SELECT model, tree_id, node_id, feature, threshold, left_id, right_id, leaf_value, cover FROM tree_nodes
