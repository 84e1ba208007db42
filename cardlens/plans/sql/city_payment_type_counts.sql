-- Payments per city and card type. (DuckDB dialect)
SELECT city, creditCardType, count(*) AS transactionsCount FROM tx GROUP BY city, creditCardType
