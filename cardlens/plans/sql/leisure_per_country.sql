-- Leisure payments per country. (DuckDB dialect)
SELECT p.country, count(*) AS transactionsCount, sum(amount) AS amount_total FROM tx t
JOIN point_countries p ON p.latitude = t.latitude AND p.longitude = t.longitude WHERE category = 'Ocio' GROUP BY p.country
