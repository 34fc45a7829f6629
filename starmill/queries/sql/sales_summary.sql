-- uses: sales_star_view
SELECT year, category_name, count(*) AS n_sales, count(*) - count(total_price) AS n_unpriced,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total_price), 0) AS revenue
FROM sales_star_view GROUP BY ALL
