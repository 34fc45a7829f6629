SELECT column_name, key_value, count(*) AS approx_rows,
       (SELECT count(*) FROM raw_sales) AS total_rows
FROM (SELECT customerid, productid, salespersonid FROM raw_sales)
UNPIVOT (key_value FOR column_name IN (customerid, productid, salespersonid))
GROUP BY column_name, key_value HAVING count(*) * 200 >= (SELECT count(*) FROM raw_sales)
