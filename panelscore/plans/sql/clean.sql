-- needs: raw_keys
SELECT * FROM (
SELECT
    CASE WHEN regexp_full_match(_sid, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(_sid AS DECIMAL(38, 9))) AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(_syear, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(_syear AS DECIMAL(38, 9))) AS INTEGER) END AS year,
    name, side, pa, bip, swings_competitive, batted_ball_events,
    CASE WHEN isfinite(avg_bat_speed) THEN avg_bat_speed END AS avg_bat_speed,
    CASE WHEN isfinite(swing_tilt) THEN swing_tilt END AS swing_tilt,
    CASE WHEN isfinite(attack_angle) THEN attack_angle END AS attack_angle,
    CASE WHEN isfinite(attack_direction) THEN attack_direction END AS attack_direction,
    CASE WHEN isfinite(avg_intercept_y_vs_plate) THEN avg_intercept_y_vs_plate END AS avg_intercept_y_vs_plate,
    CASE WHEN isfinite(avg_intercept_y_vs_batter) THEN avg_intercept_y_vs_batter END AS avg_intercept_y_vs_batter,
    CASE WHEN isfinite(avg_batter_y_position) THEN avg_batter_y_position END AS avg_batter_y_position,
    CASE WHEN isfinite(avg_batter_x_position) THEN avg_batter_x_position END AS avg_batter_x_position,
    CASE WHEN isfinite(swing_length) THEN swing_length END AS swing_length,
    CASE WHEN isfinite(avg_foot_sep) THEN avg_foot_sep END AS avg_foot_sep,
    CASE WHEN isfinite(avg_stance_angle) THEN avg_stance_angle END AS avg_stance_angle,
    est_woba, est_ba, est_slg, batter_run_value, loaded_at
FROM raw_keys
) AS typed
WHERE id IS NOT NULL AND year IS NOT NULL
