-- needs: display_names
SELECT * EXCLUDE (name, team, age, display_name), display_name AS Name, team AS Team, age AS Age FROM display_names
