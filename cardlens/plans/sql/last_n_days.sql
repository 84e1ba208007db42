-- Per-name counts over the 30 days ending on the latest date. (DuckDB dialect)
SELECT name, count(*) AS transactionsCount FROM tx
WHERE (SELECT max(date) FROM tx) - date BETWEEN 0 AND 29 GROUP BY name
