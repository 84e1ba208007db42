-- Profile of every boundary polygon. (DuckDB dialect)
SELECT polygon_id, country, CAST(len(rings) AS INTEGER) AS rings,
  CAST(list_sum(list_transform(rings, lambda r: len(r))) AS INTEGER) AS points,
  list_bool_and(list_transform(rings, lambda r: len(r) >= 4 AND r[1].lon = r[-1].lon AND r[1].lat = r[-1].lat)) AS closed,
  list_bool_and(list_transform(flatten(rings), lambda p: p.lon BETWEEN -180 AND 180 AND p.lat BETWEEN -90 AND 90)) AS in_range,
  list_min(list_transform(flatten(rings), lambda p: p.lon)) AS min_lon, list_max(list_transform(flatten(rings), lambda p: p.lon)) AS max_lon,
  list_min(list_transform(flatten(rings), lambda p: p.lat)) AS min_lat, list_max(list_transform(flatten(rings), lambda p: p.lat)) AS max_lat
FROM country_shapes
