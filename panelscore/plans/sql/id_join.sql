-- needs: scored, crosswalk, roster_dedup
SELECT s.* EXCLUDE (_rid), d.Team AS team, d.Age AS age
FROM scored s
LEFT JOIN crosswalk x ON x.id = s.id
LEFT JOIN roster_dedup d ON d.IDfg = x.fid AND d.Season = s.year
