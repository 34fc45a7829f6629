-- uses: load_fact_sales
SELECT sales_id, transaction_no, quantity, discount, total_price, f.insert_date,
       date AS sale_date, year, month_id, month_name,
       f.product_id, product_name, category_id, category_name,
       f.customer_id, customer_first_name, customer_last_name, customer_city_name,
       customer_country_name,
       f.employee_id, employee_first_name, employee_last_name, employee_city_name
FROM load_fact_sales f
LEFT JOIN calendar_days USING (sk_date)
LEFT JOIN load_dim_product USING (sk_product)
LEFT JOIN load_dim_customer USING (sk_customer)
LEFT JOIN load_dim_employee USING (sk_employee)
