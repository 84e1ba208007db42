-- Latest useful reply's country per coordinate (DuckDB dialect). Used as the CTE "best_replies"; needs "replies".
SELECT latitude, longitude, reply_country AS country FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY fetched_at DESC, reply_id DESC) AS pick
    FROM replies WHERE reply_country <> 'N/A')
WHERE pick = 1
