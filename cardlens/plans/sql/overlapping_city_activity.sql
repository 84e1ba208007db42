-- Holders active in two cities during overlapping periods. (DuckDB dialect)
SELECT a.city AS city_a, b.city AS city_b, count(*) AS overlaps, count(DISTINCT (a.name, a.ccc)) AS holders
FROM (SELECT name, ccc, city, stay, min(date) AS first, max(date) AS last FROM
        (SELECT *, sum(new) OVER (PARTITION BY name, ccc, city ORDER BY date) AS stay FROM
          (SELECT *, CASE WHEN date - lag(date) OVER (PARTITION BY name, ccc, city ORDER BY date) <= 7 THEN 0 ELSE 1 END AS new
           FROM (SELECT DISTINCT name, ccc, city, date FROM tx ))) GROUP BY name, ccc, city, stay) a
JOIN (SELECT name, ccc, city, stay, min(date) AS first, max(date) AS last FROM
        (SELECT *, sum(new) OVER (PARTITION BY name, ccc, city ORDER BY date) AS stay FROM
          (SELECT *, CASE WHEN date - lag(date) OVER (PARTITION BY name, ccc, city ORDER BY date) <= 7 THEN 0 ELSE 1 END AS new
           FROM (SELECT DISTINCT name, ccc, city, date FROM tx ))) GROUP BY name, ccc, city, stay) b
  ON a.name = b.name AND a.ccc = b.ccc AND a.city < b.city AND a.first <= b.last AND b.first <= a.last
GROUP BY a.city, b.city
