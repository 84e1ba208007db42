-- Typed records of distinct messages. (DuckDB dialect)
SELECT part_no, msg_offset, transactionDate, product, price, paymentType, name, city, ccc, lastLogin,
       latitude, longitude, description, corrupt FROM records
