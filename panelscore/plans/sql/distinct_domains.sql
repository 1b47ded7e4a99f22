-- needs: enriched
SELECT id, list_sort(list_distinct(list(year))) AS seasons, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year
FROM enriched GROUP BY id
