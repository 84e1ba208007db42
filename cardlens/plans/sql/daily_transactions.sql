-- Payments and spend per day. (DuckDB dialect)
SELECT date, count(*) AS transactionsCount, sum(amount) AS amount_total FROM tx GROUP BY date
