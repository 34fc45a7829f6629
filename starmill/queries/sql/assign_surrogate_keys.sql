-- uses: load_dim_product, load_dim_customer, load_dim_employee
SELECT 'dim_product' AS dimension, product_id AS natural_id, min(s.insert_date) AS first_batch,
       sk_product AS surrogate_key
FROM load_dim_product JOIN product_states s USING (product_id) GROUP BY ALL
UNION ALL SELECT 'dim_customer', customer_id, start_date, sk_customer FROM load_dim_customer
UNION ALL SELECT 'dim_employee', employee_id, start_date, sk_employee FROM load_dim_employee
