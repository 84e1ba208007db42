-- Leisure payments, flattened. (DuckDB dialect)
SELECT id, name, date, amount, description, category, latitude, longitude, city, country FROM tx WHERE category = 'Ocio'
