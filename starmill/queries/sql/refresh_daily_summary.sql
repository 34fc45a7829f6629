-- uses: sales_star_view
SELECT sale_date, product_id, count(*) AS n_sales, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total_price), 0) AS revenue, min(insert_date) AS first_batch,
       max(insert_date) AS last_batch
FROM sales_star_view GROUP BY ALL
