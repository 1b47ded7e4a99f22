-- needs: clean
SELECT row_number() OVER () AS _rid, *
FROM clean
WHERE avg_bat_speed IS NOT NULL AND swing_tilt IS NOT NULL AND attack_angle IS NOT NULL
  AND attack_direction IS NOT NULL AND avg_intercept_y_vs_plate IS NOT NULL
  AND avg_intercept_y_vs_batter IS NOT NULL AND avg_batter_y_position IS NOT NULL
  AND avg_batter_x_position IS NOT NULL AND swing_length IS NOT NULL AND avg_foot_sep IS NOT NULL
  AND avg_stance_angle IS NOT NULL
