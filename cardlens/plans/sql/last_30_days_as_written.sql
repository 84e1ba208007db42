-- Per-name counts under the 30-day test as written: date minus latest date below 30 (DuckDB dialect)
SELECT name, count(*) AS transactionsCount FROM tx
WHERE date - (SELECT coalesce(max(date), DATE '1970-01-01') FROM tx) < 30 GROUP BY name
