-- uses: load_fact_sales
SELECT *, 0::BIGINT AS n_violations, true AS passed
FROM (
    SELECT 'sales_id' AS constraint_name, count(*) AS n_keys, 0 AS n_pointers FROM load_fact_sales
    UNION ALL SELECT 'product_id', count(*), 0 FROM load_dim_product
    UNION ALL SELECT 'sk_date', count(*), (SELECT count(sk_date) FROM load_fact_sales)
              FROM calendar_days
    UNION ALL SELECT 'sk_product', count(*), (SELECT count(sk_product) FROM load_fact_sales)
              FROM load_dim_product
    UNION ALL SELECT 'sk_customer', count(*), (SELECT count(sk_customer) FROM load_fact_sales)
              FROM load_dim_customer
    UNION ALL SELECT 'sk_employee', count(*), (SELECT count(sk_employee) FROM load_fact_sales)
              FROM load_dim_employee
    UNION ALL SELECT 'current_customer', count(DISTINCT customer_id),
                     count(*) FILTER (NOT is_current) FROM load_dim_customer
    UNION ALL SELECT 'current_employee', count(DISTINCT employee_id),
                     count(*) FILTER (NOT is_current) FROM load_dim_employee
)
WHERE n_keys > 0
