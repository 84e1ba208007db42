-- Validated payment lines of card_payments, flattened (DuckDB dialect).
-- Used as the CTE "tx" by the report SQL files in this folder.
SELECT
    line_id AS id,
    regexp_replace(Name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
    ccc,
    date,
    amount,
    regexp_replace(Description, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS description,
    CASE regexp_replace(Description, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        WHEN 'Restaurant' THEN 'Ocio' WHEN 'Cinema' THEN 'Ocio' WHEN 'Sports' THEN 'Ocio'
        WHEN 'Shoping Mall' THEN 'Hogar' WHEN 'rent' THEN 'Hogar'
        WHEN 'car insurance' THEN 'Seguros' WHEN 'home insurance' THEN 'Seguros'
        ELSE 'Otros' END AS category,
    Payment_Type AS creditCardType,
    lat_num AS latitude,
    lon_num AS longitude,
    regexp_replace(City, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS city,
    '' AS country
FROM parsed_lines
WHERE reject_field IS NULL
