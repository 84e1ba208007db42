-- First and last day, rows and active days per name. (DuckDB dialect)
SELECT name, min(date) AS first_date, max(date) AS last_date, count(*) AS transactionsCount,
       count(DISTINCT date) AS active_days FROM tx GROUP BY name
