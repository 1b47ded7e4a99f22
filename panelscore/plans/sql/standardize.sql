-- needs: season_z
SELECT id, year, side, loaded_at, z FROM season_z
