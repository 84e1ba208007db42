-- Payment day of every line. (DuckDB dialect)
SELECT line_id, Transaction_date, date FROM parsed_lines
