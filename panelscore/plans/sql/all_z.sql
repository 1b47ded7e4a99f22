-- needs: enriched_rows
SELECT _row,
    [CASE WHEN stddev_pop(avg_bat_speed) OVER () = 0 THEN 0 ELSE (avg_bat_speed - avg(avg_bat_speed) OVER ()) / stddev_pop(avg_bat_speed) OVER () END,
     CASE WHEN stddev_pop(swing_tilt) OVER () = 0 THEN 0 ELSE (swing_tilt - avg(swing_tilt) OVER ()) / stddev_pop(swing_tilt) OVER () END,
     CASE WHEN stddev_pop(attack_angle) OVER () = 0 THEN 0 ELSE (attack_angle - avg(attack_angle) OVER ()) / stddev_pop(attack_angle) OVER () END,
     CASE WHEN stddev_pop(attack_direction) OVER () = 0 THEN 0 ELSE (attack_direction - avg(attack_direction) OVER ()) / stddev_pop(attack_direction) OVER () END,
     CASE WHEN stddev_pop(avg_intercept_y_vs_plate) OVER () = 0 THEN 0 ELSE (avg_intercept_y_vs_plate - avg(avg_intercept_y_vs_plate) OVER ()) / stddev_pop(avg_intercept_y_vs_plate) OVER () END,
     CASE WHEN stddev_pop(avg_intercept_y_vs_batter) OVER () = 0 THEN 0 ELSE (avg_intercept_y_vs_batter - avg(avg_intercept_y_vs_batter) OVER ()) / stddev_pop(avg_intercept_y_vs_batter) OVER () END,
     CASE WHEN stddev_pop(avg_batter_y_position) OVER () = 0 THEN 0 ELSE (avg_batter_y_position - avg(avg_batter_y_position) OVER ()) / stddev_pop(avg_batter_y_position) OVER () END,
     CASE WHEN stddev_pop(avg_batter_x_position) OVER () = 0 THEN 0 ELSE (avg_batter_x_position - avg(avg_batter_x_position) OVER ()) / stddev_pop(avg_batter_x_position) OVER () END,
     CASE WHEN stddev_pop(swing_length) OVER () = 0 THEN 0 ELSE (swing_length - avg(swing_length) OVER ()) / stddev_pop(swing_length) OVER () END
    ] AS z
FROM enriched_rows
