-- uses: loaded_sales, calendar_days, load_dim_customer, load_dim_employee, load_dim_product
SELECT sk_date, sk_customer, sk_employee, sk_product, salesid AS sales_id,
       transactionnumber AS transaction_no, quantity::DECIMAL(18, 2) AS quantity, discount,
       try_cast(round(s.quantity * state.product_price::DECIMAL(38, 2) * (1 - discount), 2)
                AS DECIMAL(18, 2)) AS total_price,
       batchid AS insert_date, customer_id, c.start_date AS customer_start,
       employee_id, e.start_date AS employee_start, state.product_id
FROM loaded_sales s
LEFT JOIN calendar_days ON salesdate = date
ASOF LEFT JOIN load_dim_customer c ON customerid = customer_id AND batchid >= c.start_date
ASOF LEFT JOIN load_dim_employee e ON salespersonid = employee_id AND batchid >= e.start_date
ASOF LEFT JOIN product_states state ON productid = state.product_id AND batchid >= state.insert_date
LEFT JOIN load_dim_product p ON state.product_id = p.product_id
