-- Country of every distinct message coordinate by the even-odd rule (DuckDB dialect).
-- Used as the CTE "message_point_countries"; needs "mtx".
SELECT p.latitude, p.longitude, coalesce(min(c.country), 'N/A') AS country
FROM (SELECT DISTINCT latitude, longitude FROM mtx) p
LEFT JOIN (
    SELECT pt.latitude, pt.longitude, e.polygon_id, any_value(e.country) AS country
    FROM (SELECT DISTINCT latitude, longitude FROM mtx
          WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) pt
    JOIN (
        SELECT polygon_id, country,
               ring[i].lon AS x1, ring[i].lat AS y1,
               ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END].lon AS x2,
               ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END].lat AS y2
        FROM (SELECT polygon_id, country, ring, unnest(generate_series(1, len(ring))) AS i
              FROM (SELECT polygon_id, country, unnest(rings) AS ring FROM country_shapes))
    ) e ON (e.y1 > pt.latitude) <> (e.y2 > pt.latitude)
       AND pt.longitude < e.x1 + (e.x2 - e.x1) * (pt.latitude - e.y1) / (e.y2 - e.y1)
    GROUP BY pt.latitude, pt.longitude, e.polygon_id
    HAVING count(*) % 2 = 1
) c ON c.latitude = p.latitude AND c.longitude = p.longitude
GROUP BY p.latitude, p.longitude
