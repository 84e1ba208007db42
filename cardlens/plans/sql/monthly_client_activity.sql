-- Payments per name and month. (DuckDB dialect)
SELECT name, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS transactionsCount FROM tx GROUP BY 1, 2
