-- Transactions with the latest useful reply's country. (DuckDB dialect)
SELECT id, t.latitude, t.longitude, city, coalesce(b.country, 'N/A') AS country FROM tx t
LEFT JOIN best_replies b ON b.latitude = t.latitude AND b.longitude = t.longitude
