-- Per city its holders and those who paid there in the 30 days before their first impossible journey. (DuckDB dialect)
SELECT city, count(*) AS holders, count_if(hit) AS hit_holders, count_if(hit) / count(*) AS share
FROM (
    WITH paid AS (
        SELECT *, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS holder, epoch_us(transactionDate) AS instant FROM records
        WHERE name IS NOT NULL AND ccc IS NOT NULL AND transactionDate IS NOT NULL
          AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    ), steps AS (
        SELECT holder, ccc, instant, lag(instant) OVER journey AS instant0, radians(latitude) AS lat, radians(longitude) AS lon,
               radians(lag(latitude) OVER journey) AS lat0, radians(lag(longitude) OVER journey) AS lon0
        FROM paid WINDOW journey AS (PARTITION BY holder, ccc ORDER BY instant, topic, part_no, msg_offset)
    ), alerts AS (
        SELECT holder, ccc, min(instant) AS alert FROM steps
        WHERE 2 * 6371 * asin(sqrt(least(1, sin((lat - lat0) / 2) ^ 2 + cos(lat) * cos(lat0) * sin((lon - lon0) / 2) ^ 2))) > (instant - instant0) / 3.6e9 * 900
        GROUP BY holder, ccc
    )
    SELECT regexp_replace(city, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS city, holder, ccc,
           bool_or(coalesce(instant < alert AND instant >= alert - 30 * 86400000000, false)) AS hit
    FROM paid LEFT JOIN alerts USING (holder, ccc) WHERE city IS NOT NULL GROUP BY ALL
)
GROUP BY city
