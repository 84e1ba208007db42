-- The nested transaction table. (DuckDB dialect)
SELECT struct_pack(id := id, name := name, ccc := ccc) AS client, date, amount, description, category, creditCardType,
       struct_pack(latitude := latitude, longitude := longitude, city := city, country := country) AS geolocation FROM tx
