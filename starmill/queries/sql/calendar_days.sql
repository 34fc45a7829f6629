-- The default calendar dimension.
SELECT row_number() OVER (ORDER BY day)::INT AS sk_date, day::DATE AS date,
       strftime(day, '%B %d, %Y') AS days, month(day)::INT AS month_id,
       monthname(day) AS month_name, year(day)::INT AS year
FROM generate_series(DATE '2000-01-01', DATE '2100-12-31', INTERVAL 1 DAY) AS days (day)
