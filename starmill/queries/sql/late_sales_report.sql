-- uses: sales_star_view
SELECT insert_date, count(*) AS n_sales, count(*) FILTER (sale_date IS NULL) AS n_undated,
       count(*) FILTER (sale_date > insert_date) AS n_future,
       count(*) FILTER (sale_date <= previous) AS n_late,
       max(insert_date - sale_date) FILTER (sale_date <= insert_date)::INT AS max_lag_days,
       avg(insert_date - sale_date) FILTER (sale_date <= insert_date) AS mean_lag_days
FROM sales_star_view
JOIN (
    SELECT insert_date, lag(insert_date) OVER (ORDER BY insert_date) AS previous
    FROM sales_star_view GROUP BY insert_date
) USING (insert_date)
GROUP BY insert_date
