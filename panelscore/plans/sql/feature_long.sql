-- needs: enriched_rows
SELECT _row, year, feature, value, position FROM (
    SELECT _row, year, 'avg_bat_speed' AS feature, avg_bat_speed AS value, 0 AS position FROM enriched_rows
    UNION ALL SELECT _row, year, 'swing_tilt', swing_tilt, 1 FROM enriched_rows
    UNION ALL SELECT _row, year, 'attack_angle', attack_angle, 2 FROM enriched_rows
    UNION ALL SELECT _row, year, 'attack_direction', attack_direction, 3 FROM enriched_rows
    UNION ALL SELECT _row, year, 'avg_intercept_y_vs_plate', avg_intercept_y_vs_plate, 4 FROM enriched_rows
    UNION ALL SELECT _row, year, 'avg_intercept_y_vs_batter', avg_intercept_y_vs_batter, 5 FROM enriched_rows
    UNION ALL SELECT _row, year, 'avg_batter_y_position', avg_batter_y_position, 6 FROM enriched_rows
    UNION ALL SELECT _row, year, 'avg_batter_x_position', avg_batter_x_position, 7 FROM enriched_rows
    UNION ALL SELECT _row, year, 'swing_length', swing_length, 8 FROM enriched_rows) AS u
