-- Three busiest names per city. (DuckDB dialect)
SELECT city, CAST(rank AS INTEGER) AS rank, name, transactionsCount FROM (
  SELECT city, name, count(*) AS transactionsCount,
         row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, name) AS rank
  FROM tx GROUP BY city, name) WHERE rank <= 3
