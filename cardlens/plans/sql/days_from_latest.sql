-- Signed days from the latest date. (DuckDB dialect)
SELECT id, date, CAST(date - (SELECT max(date) FROM tx) AS INTEGER) AS days FROM tx
