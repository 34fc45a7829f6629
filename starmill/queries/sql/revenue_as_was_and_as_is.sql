-- uses: sales_star_view
SELECT s.customer_country_name AS country_then, c.customer_country_name AS country_now,
       count(DISTINCT customer_id) AS n_customers, count(*) AS n_sales,
       coalesce(sum(total_price), 0) AS revenue
FROM sales_star_view s JOIN load_dim_customer c USING (customer_id) WHERE is_current GROUP BY ALL
