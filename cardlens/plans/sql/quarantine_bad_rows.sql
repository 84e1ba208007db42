-- Rejected lines with the failing field. (DuckDB dialect)
SELECT line_id, source_file, reject_field AS field, CASE reject_field
    WHEN 'Name' THEN Name WHEN 'Account_Created' THEN Account_Created WHEN 'Transaction_date' THEN Transaction_date
    WHEN 'Price' THEN Price WHEN 'Description' THEN Description WHEN 'Latitude' THEN Latitude
    WHEN 'Longitude' THEN Longitude WHEN 'City' THEN City END AS raw_value
FROM parsed_lines WHERE reject_field IS NOT NULL
