-- uses: batch_geography
SELECT batchid, customerid AS customer_id, firstname AS customer_first_name,
       middleinitial AS customer_middle_initial_name, lastname AS customer_last_name,
       address AS customer_address, cityid AS customer_city_id, cityname AS customer_city_name,
       zipcode AS customer_zipcode, known_countryid AS customer_country_id,
       countryname AS customer_country_name, countrycode AS customer_country_code
FROM (SELECT DISTINCT ON (customerid, batchid) * FROM raw_customers ORDER BY ALL)
LEFT JOIN batch_geography USING (cityid, batchid)
WHERE customerid IS NOT NULL
