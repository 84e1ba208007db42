-- Payments and spend by country, category and month, with every subtotal. (DuckDB dialect)
SELECT p.country, category, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS transactionsCount, sum(amount) AS amount_total
FROM tx t JOIN point_countries p ON p.latitude = t.latitude AND p.longitude = t.longitude
GROUP BY CUBE (p.country, category, CAST(date_trunc('month', date) AS DATE))
