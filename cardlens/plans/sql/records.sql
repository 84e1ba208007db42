-- Decoded records of the distinct payment messages (DuckDB dialect). Used as the CTE "records".
SELECT topic, part_no, msg_offset, msg_time, value, readable,
    CASE WHEN readable AND json_type(j, '$.transactionDate') = 'VARCHAR'
         THEN TRY_CAST(json_extract_string(j, '$.transactionDate') AS TIMESTAMPTZ) END AS transactionDate,
    CASE WHEN readable AND json_type(j, '$.product') = 'VARCHAR' THEN json_extract_string(j, '$.product') END AS product,
    CASE WHEN readable AND json_type(j, '$.price') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.price') AS INTEGER) END AS price,
    CASE WHEN readable AND json_type(j, '$.paymentType') = 'VARCHAR' THEN json_extract_string(j, '$.paymentType') END AS paymentType,
    CASE WHEN readable AND json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
    CASE WHEN readable AND json_type(j, '$.city') = 'VARCHAR' THEN json_extract_string(j, '$.city') END AS city,
    CASE WHEN readable AND json_type(j, '$.ccc') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.ccc') AS INTEGER) END AS ccc,
    CASE WHEN readable AND json_type(j, '$.lastLogin') = 'VARCHAR'
         THEN TRY_CAST(json_extract_string(j, '$.lastLogin') AS TIMESTAMPTZ) END AS lastLogin,
    CASE WHEN readable AND json_type(j, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(j, '$.latitude') AS DOUBLE) END AS latitude,
    CASE WHEN readable AND json_type(j, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(j, '$.longitude') AS DOUBLE) END AS longitude,
    CASE WHEN readable AND json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') END AS description,
    CASE WHEN NOT readable THEN value END AS corrupt
FROM (SELECT *, CASE WHEN readable THEN value END AS j FROM (
      SELECT *, coalesce(regexp_matches(value, '^[ \t\r\n]*\{') AND json_valid(value)
                         AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS readable
      FROM (SELECT DISTINCT ON (topic, part_no, msg_offset) * FROM payment_messages)))
