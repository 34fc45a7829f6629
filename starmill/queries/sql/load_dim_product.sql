-- uses: product_states
SELECT sk_product, latest.*
FROM (SELECT DISTINCT ON (product_id) * FROM product_states ORDER BY insert_date DESC) latest
JOIN (
    SELECT product_id, row_number() OVER (ORDER BY min(insert_date), product_id) AS sk_product
    FROM product_states GROUP BY product_id
) USING (product_id)
