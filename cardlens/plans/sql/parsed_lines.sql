-- Every card_payments line with its fields converted and the first failing field (DuckDB dialect).
-- Used as the CTE "parsed_lines".
SELECT *,
    CASE
        WHEN Name IS NULL THEN 'Name'
        WHEN ccc IS NULL THEN 'Account_Created'
        WHEN date IS NULL THEN 'Transaction_date'
        WHEN amount IS NULL THEN 'Price'
        WHEN Description IS NULL THEN 'Description'
        WHEN lat_num IS NULL THEN 'Latitude'
        WHEN lon_num IS NULL THEN 'Longitude'
        WHEN City IS NULL THEN 'City'
    END AS reject_field
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(Account_Created, '[+-]?[0-9]+') THEN TRY_CAST(Account_Created AS BIGINT) END AS ccc,
        CASE WHEN regexp_matches(Transaction_date, '^\s*(\d+)/(\d+)/(\d+) +(\d+):(\d+)') THEN CAST(
            make_date(
                CASE WHEN length(regexp_extract(Transaction_date, '^\s*(\d+)/(\d+)/(\d+)', 3)) = 2 THEN
                    CASE WHEN CAST(regexp_extract(Transaction_date, '^\s*(\d+)/(\d+)/(\d+)', 3) AS BIGINT) >= 50
                         THEN 1900 ELSE 2000 END + CAST(regexp_extract(Transaction_date, '^\s*(\d+)/(\d+)/(\d+)', 3) AS BIGINT)
                ELSE CAST(regexp_extract(Transaction_date, '^\s*(\d+)/(\d+)/(\d+)', 3) AS BIGINT) END, 1, 1)
            + to_months(CAST(regexp_extract(Transaction_date, '^\s*(\d+)/', 1) AS BIGINT) - 1)
            + to_days(CAST(regexp_extract(Transaction_date, '^\s*(\d+)/(\d+)/', 2) AS BIGINT) - 1
                      + (60 * CAST(regexp_extract(Transaction_date, '^\s*(\d+)/(\d+)/(\d+) +(\d+):(\d+)', 4) AS BIGINT)
                         + CAST(regexp_extract(Transaction_date, '^\s*(\d+)/(\d+)/(\d+) +(\d+):(\d+)', 5) AS BIGINT)) // 1440)
            AS DATE) END AS date,
        CASE WHEN regexp_full_match(regexp_replace(Price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                    '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(regexp_replace(Price, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS amount,
        CASE WHEN regexp_full_match(regexp_replace(Latitude, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                    '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(regexp_replace(Latitude, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lat_num,
        CASE WHEN regexp_full_match(regexp_replace(Longitude, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                    '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(regexp_replace(Longitude, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lon_num
    FROM card_payments
)
