-- Enriched transactions, flattened. (DuckDB dialect)
SELECT id AS idClient, date, amount, description, category, t.latitude, t.longitude, city, p.country FROM tx t
JOIN point_countries p ON p.latitude = t.latitude AND p.longitude = t.longitude
