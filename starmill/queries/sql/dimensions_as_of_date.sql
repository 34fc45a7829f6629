-- uses: load_dim_customer, load_dim_employee
SELECT 'dim_customer' AS dimension, v.customer_id AS natural_id,
       v.customer_first_name AS first_name, v.customer_last_name AS last_name,
       v.customer_city_name AS city_name, v.customer_country_name AS country_name,
       v.start_date, v.end_date, v.is_current, now.customer_city_name AS current_city_name
FROM load_dim_customer v
JOIN load_dim_customer now ON v.customer_id = now.customer_id AND now.is_current
WHERE v.start_date <= '2022-03-29' AND v.end_date > '2022-03-29'
UNION ALL
SELECT 'dim_employee', v.employee_id, v.employee_first_name, v.employee_last_name,
       v.employee_city_name, v.employee_country_name, v.start_date, v.end_date, v.is_current,
       now.employee_city_name
FROM load_dim_employee v
JOIN load_dim_employee now ON v.employee_id = now.employee_id AND now.is_current
WHERE v.start_date <= '2022-03-29' AND v.end_date >= '2022-03-29'
