-- The high-value purchases as read back from their ORC folder (DuckDB dialect)
SELECT name, ccc FROM tx WHERE amount > 500
