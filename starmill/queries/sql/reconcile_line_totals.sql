-- uses: load_fact_sales
SELECT insert_date,
       CASE WHEN total_price IS NULL THEN 'unpriced' WHEN totalprice IS NULL THEN 'not_reported'
            WHEN totalprice = total_price THEN 'equal'
            WHEN totalprice > total_price THEN 'till_higher' ELSE 'till_lower' END AS outcome,
       count(*) AS n_sales, coalesce(sum(total_price), 0) AS warehouse_total,
       coalesce(sum(totalprice), 0) AS till_total,
       max(abs(totalprice::DECIMAL(38, 2) - total_price)) AS largest_gap
FROM load_fact_sales JOIN loaded_sales ON sales_id = salesid GROUP BY ALL
