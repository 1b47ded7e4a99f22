-- needs: enriched
SELECT e.id, e.year, e.side, e.loaded_at, e.team, t.team_name, t.league, t.division
FROM enriched e LEFT JOIN team_dim t ON t.team = e.team
