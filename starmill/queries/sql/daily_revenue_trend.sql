-- uses: sales_star_view
SELECT *, sum(revenue) OVER (ORDER BY sale_date ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (ORDER BY sale_date ROWS 27 PRECEDING) AS revenue_28d,
       lag(revenue, 7) OVER (ORDER BY sale_date) AS revenue_week_before
FROM (
    SELECT date AS sale_date, days, count(sales_id) AS n_sales,
           coalesce(sum(total_price), 0) AS revenue
    FROM calendar_days LEFT JOIN sales_star_view ON sale_date = date
    WHERE date >= (SELECT min(sale_date) FROM sales_star_view)
      AND date <= (SELECT max(sale_date) FROM sales_star_view)
    GROUP BY date, days
)
