-- Batch and speed counts per city (DuckDB dialect)
SELECT city, coalesce(b, 0) AS batch_count, coalesce(s, 0) AS speed_count, coalesce(b, 0) + coalesce(s, 0) AS total FROM
  (SELECT city, count(*) AS b FROM tx GROUP BY city)
  FULL OUTER JOIN
  (SELECT city, count(*) AS s FROM mtx GROUP BY city)
  USING (city)
