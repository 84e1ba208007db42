-- Numbers of every line. (DuckDB dialect)
SELECT line_id, ccc, amount, lat_num AS latitude, lon_num AS longitude FROM parsed_lines
