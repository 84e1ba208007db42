-- Number and running spend of each holder's payments. (DuckDB dialect)
SELECT id, name, ccc, date, amount, row_number() OVER holder AS payment_no, sum(amount) OVER holder AS running_total
FROM tx WINDOW holder AS (PARTITION BY name, ccc ORDER BY date, id)
