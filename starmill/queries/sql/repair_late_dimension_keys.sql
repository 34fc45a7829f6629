-- uses: load_fact_sales
SELECT sales_id, f.insert_date,
       if(f.product_id IS NOT NULL, total_price,
          try_cast(round(s.quantity * p.product_price::DECIMAL(38, 2) * (1 - s.discount), 2)
                   AS DECIMAL(18, 2))) AS total_price,
       c.id AS customer_id, coalesce(customer_start, c.began) AS customer_start,
       e.id AS employee_id, coalesce(employee_start, e.began) AS employee_start, p.product_id,
       [role FOR role IN [
           if(f.customer_id IS NULL AND c.id IS NOT NULL, 'customer', NULL),
           if(f.employee_id IS NULL AND e.id IS NOT NULL, 'employee', NULL),
           if(f.product_id IS NULL AND p.product_id IS NOT NULL, 'product', NULL)
       ] IF role IS NOT NULL] AS repaired
FROM load_fact_sales f
JOIN loaded_sales s ON sales_id = salesid
LEFT JOIN (SELECT customer_id AS id, min(start_date) AS began FROM load_dim_customer GROUP BY ALL) c
    ON customerid = c.id
LEFT JOIN (SELECT employee_id AS id, min(start_date) AS began FROM load_dim_employee GROUP BY ALL) e
    ON salespersonid = e.id
LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM product_states ORDER BY insert_date) p
    ON productid = p.product_id
WHERE len(repaired) > 0
