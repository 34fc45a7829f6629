-- uses: load_fact_sales
SELECT * EXCLUDE (earned),
       CASE WHEN revenue <= 0 THEN 'none'
            WHEN (cumulative_revenue - revenue) * 100 < earned * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < earned * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS position,
           sum(revenue) OVER best_first AS cumulative_revenue,
           sum(greatest(revenue, 0)) OVER () AS earned
    FROM (
        SELECT product_id, count(sales_id) AS n_sales, coalesce(sum(total_price), 0) AS revenue
        FROM load_dim_product LEFT JOIN load_fact_sales USING (product_id) GROUP BY product_id
    )
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
