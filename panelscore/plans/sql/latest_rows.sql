-- needs: clean
SELECT * EXCLUDE (_pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, year, side
        ORDER BY loaded_at DESC, id, year, name NULLS FIRST, side NULLS FIRST, pa NULLS FIRST, bip NULLS FIRST,
                 swings_competitive NULLS FIRST, batted_ball_events NULLS FIRST, avg_bat_speed NULLS FIRST,
                 swing_tilt NULLS FIRST, attack_angle NULLS FIRST, attack_direction NULLS FIRST,
                 avg_intercept_y_vs_plate NULLS FIRST, avg_intercept_y_vs_batter NULLS FIRST,
                 avg_batter_y_position NULLS FIRST, avg_batter_x_position NULLS FIRST, swing_length NULLS FIRST,
                 avg_foot_sep NULLS FIRST, avg_stance_angle NULLS FIRST, est_woba NULLS FIRST, est_ba NULLS FIRST,
                 est_slg NULLS FIRST, batter_run_value NULLS FIRST) AS _pick
    FROM clean) AS l
WHERE _pick = 1
