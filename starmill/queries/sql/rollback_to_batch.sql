-- uses: load_fact_sales
SELECT * FROM (
    (SELECT DISTINCT ON (product_id) 'dim_product' AS table_name, product_id AS natural_id,
            insert_date AS from_date, NULL::DATE AS end_date, product_price AS amount
     FROM product_states WHERE insert_date <= '2022-04-19' ORDER BY insert_date DESC)
    UNION ALL
    SELECT 'dim_customer', customer_id, start_date,
           if(end_date <= '2022-04-19', end_date, DATE '9999-12-31'), NULL FROM load_dim_customer
    UNION ALL
    SELECT 'dim_employee', employee_id, start_date,
           if(end_date < '2022-04-19', end_date, DATE '9999-12-31'), NULL FROM load_dim_employee
    UNION ALL
    SELECT 'fact_sales', sales_id, insert_date, NULL, total_price FROM load_fact_sales
)
WHERE from_date <= '2022-04-19'
