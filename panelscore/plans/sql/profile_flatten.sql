SELECT id, height, TRY_CAST(weight_s AS INTEGER) AS weight, TRY_CAST(age_s AS INTEGER) AS current_age,
    CASE WHEN person IS NOT NULL THEN coalesce(bat, 'R') END AS bat_side, pitch AS pitch_hand,
    city AS birth_city, state AS birth_state, country AS birth_country,
    concat_ws(' | ',
        CASE WHEN height IS NOT NULL AND weight_s IS NOT NULL THEN height || ', ' || weight_s || ' lbs' END,
        CASE WHEN bat IS NOT NULL OR pitch IS NOT NULL THEN 'B/T: ' || concat_ws('/', bat, pitch) END,
        CASE WHEN age_s IS NOT NULL THEN 'Age: ' || age_s END,
        CASE WHEN city IS NOT NULL OR nullif(state, '') IS NOT NULL OR country IS NOT NULL
             THEN concat_ws(', ', city, nullif(state, ''), country) END) AS bio
FROM (
    SELECT id, person,
        json_extract_string(person, '$.height') AS height, json_extract_string(person, '$.weight') AS weight_s,
        json_extract_string(person, '$.currentAge') AS age_s, json_extract_string(person, '$.batSide.code') AS bat,
        json_extract_string(person, '$.pitchHand.code') AS pitch, json_extract_string(person, '$.birthCity') AS city,
        json_extract_string(person, '$.birthStateProvince') AS state, json_extract_string(person, '$.birthCountry') AS country
    FROM (
        SELECT id, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.people[0]') END AS person
        FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, payload NULLS LAST) AS _pick
              FROM player_bios) AS b
        WHERE _pick = 1) AS p) AS f
