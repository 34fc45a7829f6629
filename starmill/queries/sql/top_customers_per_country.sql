-- uses: sales_star_view
SELECT customer_country_name AS country_name,
       row_number() OVER (PARTITION BY country_name ORDER BY revenue DESC, customer_id)::INT
           AS position,
       customer_id, customer_first_name AS first_name, customer_last_name AS last_name,
       n_sales, revenue, last_sale
FROM (
    SELECT customer_id, count(*) AS n_sales, coalesce(sum(total_price), 0) AS revenue,
           max(sale_date) AS last_sale
    FROM sales_star_view GROUP BY ALL
)
JOIN load_dim_customer USING (customer_id)
WHERE is_current
QUALIFY position <= 20
