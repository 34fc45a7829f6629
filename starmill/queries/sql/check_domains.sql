-- uses: delivered_values, dated_sales, priced_products, dated_employees
SELECT table_name, batchid, key_value, column_name, 'too_long' AS rule, value
FROM delivered_values
WHERE length(value) > CASE
    WHEN column_name IN ('categoryname', 'transactionnumber') THEN 255
    WHEN column_name IN ('cityname', 'countryname', 'firstname', 'lastname') THEN 100
    WHEN column_name = 'productname' THEN 50
    WHEN column_name IN ('class', 'resistant') THEN 25
    WHEN column_name IN ('zipcode', 'vitalitydays') THEN 10
    WHEN column_name IN ('countrycode', 'middleinitial') THEN 5
    WHEN column_name = 'gender' THEN 3 END
UNION ALL SELECT 'raw_sales', batchid, salesid, 'salesdate', 'bad_value', salesdate
          FROM dated_sales WHERE bad_date
UNION ALL SELECT 'raw_products', batchid, productid, 'price', 'bad_value', price
          FROM priced_products WHERE bad_price
UNION ALL SELECT 'raw_employees', batchid, employeeid, 'birthdate', 'bad_value', birthdate
          FROM dated_employees WHERE bad_date
