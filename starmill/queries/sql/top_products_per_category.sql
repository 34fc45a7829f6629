-- uses: sales_star_view
SELECT category_id,
       row_number() OVER (category ORDER BY revenue DESC, product_id)::INT AS position,
       product_id, product_name, category_name, units, revenue,
       if(sum(revenue) OVER category > 0, revenue::DOUBLE / sum(revenue) OVER category, NULL)
           AS revenue_share
FROM (
    SELECT category_id, product_id, product_name, category_name,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total_price), 0) AS revenue
    FROM sales_star_view WHERE product_id IS NOT NULL GROUP BY ALL
)
WINDOW category AS (PARTITION BY category_id)
QUALIFY position <= 10
