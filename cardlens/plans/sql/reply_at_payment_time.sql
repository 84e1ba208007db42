-- The latest useful reply for each message's place when it arrived. (DuckDB dialect)
SELECT topic, part_no, msg_offset, reply_id, coalesce(reply_country, 'N/A') AS country,
       CAST((epoch_us(msg_time) - epoch_us(fetched_at)) // 1000000 AS BIGINT) AS age_seconds
FROM (SELECT m.topic, m.part_no, m.msg_offset, m.msg_time, r.reply_id, r.fetched_at, r.reply_country,
             row_number() OVER (PARTITION BY m.topic, m.part_no, m.msg_offset ORDER BY r.fetched_at DESC, r.reply_id DESC) AS pick
      FROM records m LEFT JOIN (SELECT * FROM replies WHERE reply_country <> 'N/A') r
        ON r.latitude = m.latitude AND r.longitude = m.longitude AND r.fetched_at <= m.msg_time)
WHERE pick = 1
