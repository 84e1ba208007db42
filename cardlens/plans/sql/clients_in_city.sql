-- London payments per name. (DuckDB dialect)
SELECT name, count(*) AS transactionsCount FROM tx WHERE city = 'London' GROUP BY name
