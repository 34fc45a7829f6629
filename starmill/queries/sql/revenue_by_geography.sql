-- uses: sales_star_view
SELECT CASE grouping(customer_country_name, customer_city_name)
           WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       customer_country_name AS country_name, customer_city_name AS city_name,
       count(*) AS n_sales, count(DISTINCT customer_id) AS n_customers,
       coalesce(sum(total_price), 0) AS revenue
FROM sales_star_view GROUP BY ROLLUP (customer_country_name, customer_city_name)
