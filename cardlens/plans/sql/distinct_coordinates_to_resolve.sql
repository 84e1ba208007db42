-- Coordinates no reply resolves. (DuckDB dialect)
SELECT t.latitude, t.longitude, count(*) AS transactions FROM tx t
WHERE NOT EXISTS (SELECT 1 FROM best_replies b WHERE b.latitude = t.latitude AND b.longitude = t.longitude)
GROUP BY t.latitude, t.longitude
