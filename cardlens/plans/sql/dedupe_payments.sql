-- Groups of identical lines. (DuckDB dialect)
SELECT min(line_id) AS line_id, count(*) AS copies FROM card_payments
GROUP BY Transaction_date, Product, Price, Payment_Type, Name, City, Account_Created, Last_Login, Latitude, Longitude, Description
