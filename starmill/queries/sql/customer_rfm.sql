-- uses: sales_star_view
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, min(today - sale_date)::INT AS recency_days,
           count(DISTINCT sale_date) AS frequency, coalesce(sum(total_price), 0) AS monetary
    FROM (SELECT *, max(insert_date) OVER () AS today FROM sales_star_view)
    WHERE customer_id IS NOT NULL AND sale_date <= today
    GROUP BY customer_id
)
