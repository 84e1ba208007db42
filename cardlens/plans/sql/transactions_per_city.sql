-- Payments per city. (DuckDB dialect)
SELECT city, count(*) AS count FROM tx GROUP BY city
