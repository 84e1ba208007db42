-- Messages arriving over an hour after the payment. (DuckDB dialect)
SELECT part_no, msg_offset, transactionDate, msg_time,
       CAST(floor((epoch_us(msg_time) - epoch_us(transactionDate)) / 1000000) AS BIGINT) AS delay_seconds
FROM records WHERE transactionDate IS NOT NULL AND epoch_us(msg_time) - epoch_us(transactionDate) > 3600000000
