-- needs: enriched
SELECT CAST(trunc(min(age)) AS BIGINT) AS age_min, CAST(trunc(max(age)) AS BIGINT) AS age_max,
    CAST(min(swings_competitive) AS BIGINT) AS swings_min, CAST(max(swings_competitive) AS BIGINT) AS swings_max,
    coalesce(max(year) FILTER (WHERE year = 2025), max(year)) AS default_season
FROM enriched
