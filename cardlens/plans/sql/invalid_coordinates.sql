-- Payments with impossible coordinates. (DuckDB dialect)
SELECT id, latitude, longitude FROM tx WHERE NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180)
