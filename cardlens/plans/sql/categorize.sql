-- Category of every described line. (DuckDB dialect)
SELECT line_id, d AS description, CASE d
    WHEN 'Restaurant' THEN 'Ocio' WHEN 'Cinema' THEN 'Ocio' WHEN 'Sports' THEN 'Ocio'
    WHEN 'Shoping Mall' THEN 'Hogar' WHEN 'rent' THEN 'Hogar'
    WHEN 'car insurance' THEN 'Seguros' WHEN 'home insurance' THEN 'Seguros' ELSE 'Otros' END AS category
FROM (SELECT line_id, regexp_replace(Description, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d FROM card_payments WHERE Description IS NOT NULL)
