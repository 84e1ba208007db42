-- Distinct messages with delivery counts. (DuckDB dialect)
SELECT topic, part_no, msg_offset, any_value(msg_time) AS msg_time, any_value(value) AS value, count(*) AS deliveries
FROM payment_messages GROUP BY topic, part_no, msg_offset
