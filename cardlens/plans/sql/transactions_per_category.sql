-- Payments and spend per category. (DuckDB dialect)
SELECT category, count(*) AS transactionsCount, sum(amount) AS amount_total FROM tx GROUP BY category
