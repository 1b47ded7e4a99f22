-- needs: raw_keys
SELECT id AS raw_id, year AS raw_year, name, loaded_at,
    CASE WHEN NOT coalesce(regexp_full_match(_sid, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
              OR TRY_CAST(trunc(TRY_CAST(_sid AS DECIMAL(38, 9))) AS BIGINT) IS NULL THEN 'bad_id'
         ELSE 'bad_year' END AS reason
FROM raw_keys
WHERE NOT coalesce(regexp_full_match(_sid, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
   OR TRY_CAST(trunc(TRY_CAST(_sid AS DECIMAL(38, 9))) AS BIGINT) IS NULL
   OR NOT coalesce(regexp_full_match(_syear, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
   OR TRY_CAST(trunc(TRY_CAST(_syear AS DECIMAL(38, 9))) AS INTEGER) IS NULL
