-- needs: enriched
SELECT row_number() OVER () AS _row, * FROM enriched
