-- Payments per card type as typed. (DuckDB dialect)
SELECT creditCardType, count(*) AS transactionsCount FROM tx GROUP BY creditCardType
