-- The enriched table as read back from its Parquet folder (DuckDB dialect)
SELECT struct_pack(id := id, name := name, ccc := ccc) AS client, date, amount, description, category, creditCardType,
       struct_pack(latitude := t.latitude, longitude := t.longitude, city := city, country := p.country) AS geolocation
FROM tx t JOIN point_countries p ON p.latitude = t.latitude AND p.longitude = t.longitude
