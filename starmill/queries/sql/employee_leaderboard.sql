-- uses: sales_star_view
SELECT year, month_id, employee_id, employee_first_name AS first_name,
       employee_last_name AS last_name, n_sales, n_discounted, n_receipts, revenue,
       rank() OVER (PARTITION BY year, month_id ORDER BY revenue DESC)::INT AS revenue_rank
FROM (
    SELECT year, month_id, employee_id, count(*) AS n_sales,
           count(*) FILTER (discount > 0) AS n_discounted,
           count(DISTINCT nullif(transaction_no, '')) AS n_receipts,
           coalesce(sum(total_price), 0) AS revenue
    FROM sales_star_view WHERE sale_date IS NOT NULL GROUP BY ALL
)
JOIN load_dim_employee USING (employee_id)
WHERE is_current
