-- uses: sales_star_view
WITH months AS (
    SELECT year, month_id, month_name, count(*) AS n_sales,
           count(DISTINCT nullif(transaction_no, '')) AS n_receipts,
           count(DISTINCT customer_id) AS n_customers, coalesce(sum(total_price), 0) AS revenue
    FROM sales_star_view WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.revenue::DOUBLE / nullif(m.n_receipts, 0) AS revenue_per_receipt,
       if(before.revenue > 0, m.revenue::DOUBLE / before.revenue - 1, NULL) AS growth,
       sum(m.revenue) OVER (PARTITION BY m.year ORDER BY m.month_id) AS revenue_ytd
FROM months m
LEFT JOIN months before ON before.year * 12 + before.month_id + 1 = m.year * 12 + m.month_id
