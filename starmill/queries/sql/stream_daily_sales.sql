-- uses: load_fact_sales
SELECT salesdate AS sale_date, count(*) AS n_sales, coalesce(sum(s.quantity), 0)::BIGINT AS units,
       coalesce(sum(total_price), 0) AS revenue, count(DISTINCT batchid) AS n_batches,
       max(batchid) AS last_batch
FROM loaded_sales s JOIN load_fact_sales ON salesid = sales_id
WHERE salesdate IS NOT NULL GROUP BY ALL
