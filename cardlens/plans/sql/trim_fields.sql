-- Trimmed name, city and description of every line. (DuckDB dialect)
SELECT line_id,
  regexp_replace(Name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
  regexp_replace(City, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS city,
  regexp_replace(Description, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS description FROM card_payments
