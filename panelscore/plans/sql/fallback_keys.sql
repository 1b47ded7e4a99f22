SELECT * FROM (
    SELECT regexp_replace(Name, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS fname,
        CASE WHEN regexp_full_match(_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(trunc(TRY_CAST(_s AS DECIMAL(38, 9))) AS INTEGER) END AS fseason,
        Team AS fteam, Age AS fage
    FROM (SELECT *, regexp_replace(Season, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS _s
          FROM fallback_roster) AS f) AS k
WHERE fname IS NOT NULL AND fseason IS NOT NULL
