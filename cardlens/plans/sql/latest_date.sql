-- Latest payment date or the epoch. (DuckDB dialect)
SELECT coalesce(max(date), DATE '1970-01-01') AS latest_date FROM tx
