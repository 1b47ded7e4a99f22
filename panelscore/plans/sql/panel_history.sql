-- needs: clean
SELECT * EXCLUDE (loaded_at, _state, _before, _pick), row_number() OVER k AS version, loaded_at AS valid_from, lead(loaded_at) OVER k AS valid_to
FROM (
    SELECT *, lag(_state) OVER (PARTITION BY id, year, side ORDER BY loaded_at) AS _before FROM (
        SELECT *, row(name, pa, bip, swings_competitive, batted_ball_events, avg_bat_speed, swing_tilt, attack_angle,
                      attack_direction, avg_intercept_y_vs_plate, avg_intercept_y_vs_batter, avg_batter_y_position,
                      avg_batter_x_position, swing_length, avg_foot_sep, avg_stance_angle, est_woba, est_ba, est_slg,
                      batter_run_value)::VARCHAR AS _state,
            row_number() OVER (PARTITION BY id, year, side, loaded_at
                ORDER BY name NULLS FIRST, pa NULLS FIRST, bip NULLS FIRST, swings_competitive NULLS FIRST,
                    batted_ball_events NULLS FIRST, avg_bat_speed NULLS FIRST, swing_tilt NULLS FIRST, attack_angle NULLS FIRST,
                    attack_direction NULLS FIRST, avg_intercept_y_vs_plate NULLS FIRST, avg_intercept_y_vs_batter NULLS FIRST,
                    avg_batter_y_position NULLS FIRST, avg_batter_x_position NULLS FIRST, swing_length NULLS FIRST,
                    avg_foot_sep NULLS FIRST, avg_stance_angle NULLS FIRST, est_woba NULLS FIRST, est_ba NULLS FIRST,
                    est_slg NULLS FIRST, batter_run_value NULLS FIRST) AS _pick
        FROM clean) AS loads
    WHERE _pick = 1) AS compared
WHERE _before IS NULL OR _before != _state
WINDOW k AS (PARTITION BY id, year, side ORDER BY loaded_at)
