-- uses: sales_star_view
SELECT grouping(year, category_name, discount)::INT AS rolled_up, year, category_name, discount,
       count(*) AS n_sales, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total_price), 0) AS revenue, avg(quantity::DOUBLE) AS mean_quantity
FROM sales_star_view GROUP BY CUBE (year, category_name, discount) HAVING n_sales > 0
