-- Rejected lines per landing file and failing field (DuckDB dialect)
SELECT source_file, reject_field AS field, count(*) AS lines FROM parsed_lines WHERE reject_field IS NOT NULL GROUP BY 1, 2
