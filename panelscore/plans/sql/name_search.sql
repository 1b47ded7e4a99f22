-- needs: display_names
SELECT * FROM display_names
