-- uses: sales_star_view
WITH contents AS (
    SELECT transaction_no, product_id, count(*) OVER (PARTITION BY product_id) AS n
    FROM sales_star_view
    WHERE product_id IS NOT NULL AND quantity > 0 AND transaction_no <> ''
    GROUP BY transaction_no, product_id
)
SELECT *, n_both / n_a AS confidence_ab, n_both / n_b AS confidence_ba,
       (SELECT count(DISTINCT transaction_no) FROM contents) * n_both / (n_a * n_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both, a.n AS n_a,
           b.n AS n_b
    FROM contents a JOIN contents b USING (transaction_no)
    WHERE a.product_id < b.product_id GROUP BY ALL HAVING n_both >= 5
)
