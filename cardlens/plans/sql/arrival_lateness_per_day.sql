-- Dated messages and late arrivals per UTC arrival day (DuckDB dialect)
SELECT CAST(timezone('UTC', msg_time) AS DATE) AS arrival_day, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(msg_time) - epoch_us(transactionDate) > 3600000000) AS late_messages
FROM records WHERE transactionDate IS NOT NULL GROUP BY 1
