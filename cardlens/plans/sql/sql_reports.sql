-- The short SQL form of the leisure report. (DuckDB dialect)
SELECT id AS idClient, amount, description, creditCardType FROM tx WHERE category = 'Ocio'
