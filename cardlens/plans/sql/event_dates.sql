-- UTC payment day of every dated message. (DuckDB dialect)
SELECT part_no, msg_offset, CAST(timezone('UTC', transactionDate) AS DATE) AS event_date FROM records WHERE transactionDate IS NOT NULL
