-- Payments per looked-up country. (DuckDB dialect)
SELECT p.country, count(*) AS transactionsCount FROM tx t
JOIN point_countries p ON p.latitude = t.latitude AND p.longitude = t.longitude GROUP BY p.country
