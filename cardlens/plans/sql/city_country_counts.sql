-- City against looked-up country. (DuckDB dialect)
SELECT city, country, transactionsCount, transactionsCount / sum(transactionsCount) OVER (PARTITION BY city) AS share FROM (
  SELECT t.city, p.country, count(*) AS transactionsCount FROM tx t
  JOIN point_countries p ON p.latitude = t.latitude AND p.longitude = t.longitude GROUP BY t.city, p.country)
