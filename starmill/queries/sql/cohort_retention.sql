-- uses: sales_star_view
WITH sales AS (
    SELECT *,
           date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM sales_star_view WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS n_active,
       count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(sum(total_price), 0) AS revenue
FROM sales
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
