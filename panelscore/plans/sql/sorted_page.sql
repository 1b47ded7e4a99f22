-- needs: leaderboard
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY swing_index DESC NULLS LAST, row_num) AS position, *,
        count(*) OVER () AS total_rows, CAST(ceil(count(*) OVER () / 30.0) AS BIGINT) AS total_pages
    FROM leaderboard) AS p
WHERE position <= 30
