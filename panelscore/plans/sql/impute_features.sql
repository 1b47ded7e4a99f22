-- needs: clean
SELECT id, year, side, loaded_at,
    [coalesce(avg_bat_speed, avg(avg_bat_speed) OVER (), 0.0), coalesce(swing_tilt, avg(swing_tilt) OVER (), 0.0),
     coalesce(attack_angle, avg(attack_angle) OVER (), 0.0), coalesce(attack_direction, avg(attack_direction) OVER (), 0.0),
     coalesce(avg_intercept_y_vs_plate, avg(avg_intercept_y_vs_plate) OVER (), 0.0),
     coalesce(avg_intercept_y_vs_batter, avg(avg_intercept_y_vs_batter) OVER (), 0.0),
     coalesce(avg_batter_y_position, avg(avg_batter_y_position) OVER (), 0.0),
     coalesce(avg_batter_x_position, avg(avg_batter_x_position) OVER (), 0.0),
     coalesce(swing_length, avg(swing_length) OVER (), 0.0), coalesce(avg_foot_sep, avg(avg_foot_sep) OVER (), 0.0),
     coalesce(avg_stance_angle, avg(avg_stance_angle) OVER (), 0.0)] AS x,
    CAST((avg_bat_speed IS NULL)::INT + (swing_tilt IS NULL)::INT + (attack_angle IS NULL)::INT
         + (attack_direction IS NULL)::INT + (avg_intercept_y_vs_plate IS NULL)::INT
         + (avg_intercept_y_vs_batter IS NULL)::INT + (avg_batter_y_position IS NULL)::INT
         + (avg_batter_x_position IS NULL)::INT + (swing_length IS NULL)::INT + (avg_foot_sep IS NULL)::INT
         + (avg_stance_angle IS NULL)::INT AS INTEGER) AS n_imputed
FROM clean
