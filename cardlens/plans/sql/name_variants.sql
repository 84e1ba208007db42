-- Names differing only in case or composition. (DuckDB dialect)
SELECT name_key, list_sort(list(name)) AS variants, sum(n) AS transactionsCount FROM (
  SELECT name, lower(nfc_normalize(name)) AS name_key, count(*) AS n FROM tx GROUP BY name)
GROUP BY name_key HAVING count(*) >= 2
