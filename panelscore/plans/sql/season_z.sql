-- needs: enriched_rows
SELECT _row, id, year, side, loaded_at,
    [CASE WHEN stddev_pop(avg_bat_speed) OVER w = 0 THEN 0 ELSE (avg_bat_speed - avg(avg_bat_speed) OVER w) / stddev_pop(avg_bat_speed) OVER w END,
     CASE WHEN stddev_pop(swing_tilt) OVER w = 0 THEN 0 ELSE (swing_tilt - avg(swing_tilt) OVER w) / stddev_pop(swing_tilt) OVER w END,
     CASE WHEN stddev_pop(attack_angle) OVER w = 0 THEN 0 ELSE (attack_angle - avg(attack_angle) OVER w) / stddev_pop(attack_angle) OVER w END,
     CASE WHEN stddev_pop(attack_direction) OVER w = 0 THEN 0 ELSE (attack_direction - avg(attack_direction) OVER w) / stddev_pop(attack_direction) OVER w END,
     CASE WHEN stddev_pop(avg_intercept_y_vs_plate) OVER w = 0 THEN 0 ELSE (avg_intercept_y_vs_plate - avg(avg_intercept_y_vs_plate) OVER w) / stddev_pop(avg_intercept_y_vs_plate) OVER w END,
     CASE WHEN stddev_pop(avg_intercept_y_vs_batter) OVER w = 0 THEN 0 ELSE (avg_intercept_y_vs_batter - avg(avg_intercept_y_vs_batter) OVER w) / stddev_pop(avg_intercept_y_vs_batter) OVER w END,
     CASE WHEN stddev_pop(avg_batter_y_position) OVER w = 0 THEN 0 ELSE (avg_batter_y_position - avg(avg_batter_y_position) OVER w) / stddev_pop(avg_batter_y_position) OVER w END,
     CASE WHEN stddev_pop(avg_batter_x_position) OVER w = 0 THEN 0 ELSE (avg_batter_x_position - avg(avg_batter_x_position) OVER w) / stddev_pop(avg_batter_x_position) OVER w END,
     CASE WHEN stddev_pop(swing_length) OVER w = 0 THEN 0 ELSE (swing_length - avg(swing_length) OVER w) / stddev_pop(swing_length) OVER w END
    ] AS z
FROM enriched_rows
WINDOW w AS (PARTITION BY year)
