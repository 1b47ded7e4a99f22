-- needs: pair_feature_diff
SELECT pair_id, feature, importance FROM pair_feature_diff
