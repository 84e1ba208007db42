-- Country named by every stored reply. (DuckDB dialect)
SELECT reply_id, latitude, longitude, reply_country AS country FROM replies
