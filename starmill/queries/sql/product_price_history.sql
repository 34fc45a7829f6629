-- uses: load_fact_sales
SELECT p.*, count(sales_id) AS n_sales, coalesce(sum(total_price), 0) AS revenue
FROM (
    SELECT product_id, insert_date AS valid_from,
           lead(insert_date, 1, DATE '9999-12-31') OVER history AS valid_to,
           product_price AS price, lag(product_price) OVER history AS previous_price
    FROM (
        SELECT * FROM product_states
        WINDOW batches AS (PARTITION BY product_id ORDER BY insert_date)
        QUALIFY row_number() OVER batches = 1
            OR product_price IS DISTINCT FROM lag(product_price) OVER batches
    )
    WINDOW history AS (PARTITION BY product_id ORDER BY insert_date)
) p
LEFT JOIN load_fact_sales f
    ON f.product_id = p.product_id AND insert_date >= valid_from AND insert_date < valid_to
GROUP BY ALL
