-- Name and account of every purchase above 500. (DuckDB dialect)
SELECT name, ccc FROM tx WHERE amount > 500
