-- needs: complete_rows
UNPIVOT (SELECT _rid, avg_bat_speed, swing_tilt, attack_angle, attack_direction, avg_intercept_y_vs_plate,
                avg_intercept_y_vs_batter, avg_batter_y_position, avg_batter_x_position, swing_length,
                avg_foot_sep, avg_stance_angle FROM complete_rows)
ON avg_bat_speed, swing_tilt, attack_angle, attack_direction, avg_intercept_y_vs_plate, avg_intercept_y_vs_batter,
   avg_batter_y_position, avg_batter_x_position, swing_length, avg_foot_sep, avg_stance_angle
INTO NAME feature VALUE fval
