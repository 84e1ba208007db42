-- Recent purchases above 500 per name. (DuckDB dialect)
SELECT name, count(*) AS transactionsCount FROM tx
WHERE (SELECT max(date) FROM tx) - date BETWEEN 0 AND 29 AND amount > 500 GROUP BY name
