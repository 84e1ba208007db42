-- Transactions of the distinct readable, complete messages, flattened, without ids (DuckDB dialect).
-- Used as the CTE "mtx"; needs "records".
SELECT
    regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
    CAST(ccc AS BIGINT) AS ccc,
    CAST(timezone('UTC', transactionDate) AS DATE) AS date,
    CAST(price AS DOUBLE) AS amount,
    regexp_replace(description, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS description,
    CASE regexp_replace(description, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        WHEN 'Restaurant' THEN 'Ocio' WHEN 'Cinema' THEN 'Ocio' WHEN 'Sports' THEN 'Ocio'
        WHEN 'Shoping Mall' THEN 'Hogar' WHEN 'rent' THEN 'Hogar'
        WHEN 'car insurance' THEN 'Seguros' WHEN 'home insurance' THEN 'Seguros'
        ELSE 'Otros' END AS category,
    paymentType AS creditCardType,
    latitude,
    longitude,
    regexp_replace(city, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS city,
    msg_time,
    transactionDate AS paid
FROM records
WHERE readable AND transactionDate IS NOT NULL AND price IS NOT NULL AND name IS NOT NULL AND ccc IS NOT NULL
  AND city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND description IS NOT NULL
