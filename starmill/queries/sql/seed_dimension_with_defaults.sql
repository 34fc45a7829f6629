-- uses: flatten_customer_geography
SELECT row_number() OVER (ORDER BY customer_id) AS sk_customer, customer_id, customer_first_name,
       NULL::TEXT AS customer_middle_initial_name, customer_last_name, customer_address,
       NULL::BIGINT AS customer_city_id, NULL::TEXT AS customer_city_name,
       NULL::TEXT AS customer_zipcode, NULL::BIGINT AS customer_country_id,
       NULL::TEXT AS customer_country_name, NULL::TEXT AS customer_country_code,
       DATE '2022-12-01' AS start_date, DATE '9999-12-31' AS end_date, true AS is_current
FROM (SELECT DISTINCT ON (customer_id) * FROM flatten_customer_geography ORDER BY batchid DESC)
