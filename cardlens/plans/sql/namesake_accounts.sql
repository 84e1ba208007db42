-- Names used with several accounts. (DuckDB dialect)
SELECT name, count(DISTINCT ccc) AS accounts, count(*) AS transactionsCount FROM tx
GROUP BY name HAVING count(DISTINCT ccc) >= 2
