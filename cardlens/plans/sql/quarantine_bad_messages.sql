-- Messages that cannot become transactions. (DuckDB dialect)
SELECT part_no, msg_offset, reason, value FROM (SELECT *, CASE WHEN NOT readable THEN 'unreadable'
    WHEN transactionDate IS NULL THEN 'missing transactionDate' WHEN price IS NULL THEN 'missing price'
    WHEN name IS NULL THEN 'missing name' WHEN ccc IS NULL THEN 'missing ccc' WHEN city IS NULL THEN 'missing city'
    WHEN latitude IS NULL THEN 'missing latitude' WHEN longitude IS NULL THEN 'missing longitude'
    WHEN description IS NULL THEN 'missing description' END AS reason FROM records) WHERE reason IS NOT NULL
