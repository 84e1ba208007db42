-- Purchases above 500 per name and account. (DuckDB dialect)
SELECT name, ccc, count(*) AS purchases, max(amount) AS amount_max FROM tx WHERE amount > 500 GROUP BY name, ccc
