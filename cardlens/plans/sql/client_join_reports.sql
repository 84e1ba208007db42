-- London counts per name through the client table. (DuckDB dialect)
SELECT c.name, count(*) AS transactionsCount FROM tx t JOIN (SELECT id, name FROM tx) c ON c.id = t.id
WHERE t.city = 'London' GROUP BY c.name
