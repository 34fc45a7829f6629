-- uses: load_fact_sales
SELECT sales_id, sale_date, customerid AS customer_id, new_customer AS customer_start,
       salespersonid AS employee_id, new_employee AS employee_start,
       new_customer IS DISTINCT FROM loaded_customer
           OR new_employee IS DISTINCT FROM loaded_employee AS rekeyed
FROM (
    SELECT sales_id, date AS sale_date, customerid, salespersonid,
           customer_start AS loaded_customer, employee_start AS loaded_employee,
           (SELECT coalesce(max(start_date) FILTER (start_date <= coalesce(date, batchid)),
                            min(start_date))
            FROM load_dim_customer c WHERE c.customer_id = customerid) AS new_customer,
           (SELECT coalesce(max(start_date) FILTER (start_date <= coalesce(date, batchid)),
                            min(start_date))
            FROM load_dim_employee e WHERE e.employee_id = salespersonid) AS new_employee
    FROM load_fact_sales
    JOIN loaded_sales ON sales_id = salesid
    LEFT JOIN calendar_days USING (sk_date)
)
