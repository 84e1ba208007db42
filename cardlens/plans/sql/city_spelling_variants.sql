-- Raw city spellings. (DuckDB dialect)
SELECT City AS raw_city, lower(regexp_replace(City, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS city_key, count(*) AS lines
FROM card_payments WHERE City IS NOT NULL GROUP BY City
