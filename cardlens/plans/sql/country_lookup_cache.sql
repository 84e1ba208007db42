-- Country per distinct coordinate. (DuckDB dialect)
SELECT latitude, longitude, country FROM point_countries
