-- needs: match_names, fallback_keys
SELECT m.* EXCLUDE (_st, _mname, team, age),
    coalesce(m.team, f.fteam) AS team, coalesce(m.age, f.fage) AS age
FROM match_names m
LEFT JOIN fallback_keys f ON f.fname = m._mname AND f.fseason = m.year
