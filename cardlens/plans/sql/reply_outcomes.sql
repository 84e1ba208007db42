-- Replies per day and outcome. (DuckDB dialect)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, CASE
    WHEN body IS NULL THEN 'timeout'
    WHEN NOT readable THEN 'unreadable'
    WHEN reply_country <> 'N/A' THEN 'country'
    WHEN json_type(j, '$.results') = 'ARRAY' AND json_array_length(j, '$.results') = 0 THEN 'no_result'
    ELSE 'error' END AS outcome, count(*) AS replies FROM replies GROUP BY 1, 2
