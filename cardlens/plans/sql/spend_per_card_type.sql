-- Count, total and average spend per card type. (DuckDB dialect)
SELECT creditCardType, count(*) AS transactionsCount, sum(amount) AS amount_total,
       sum(amount) / count(*) AS amount_avg FROM tx GROUP BY creditCardType
