-- Payments that repeat every week or every month. (DuckDB dialect)
SELECT name, ccc, description, every, min(date) AS first_date, max(date) AS last_date, count(*) AS dates, sum(amount) AS amount_total
FROM (SELECT *, sum(CASE WHEN follows THEN 0 ELSE 1 END) OVER (PARTITION BY name, ccc, description, every ORDER BY date) AS number
      FROM (SELECT d.*, i.every, coalesce(gap BETWEEN i.low AND i.high, false) AS follows
            FROM (SELECT *, date - lag(date) OVER (PARTITION BY name, ccc, description ORDER BY date) AS gap
                  FROM (SELECT name, ccc, description, date, sum(amount) AS amount FROM tx GROUP BY name, ccc, description, date)) d
            CROSS JOIN (VALUES ('week', 6, 8), ('month', 28, 31)) i(every, low, high)))
GROUP BY name, ccc, description, every, number HAVING count(*) >= 4
