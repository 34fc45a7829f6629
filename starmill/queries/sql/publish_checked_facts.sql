-- uses: load_fact_sales
WITH drafts AS (
    SELECT batchid, count(*) AS n_ids, count(*) FILTER (insert_date < batchid) AS n_old,
           min(insert_date) FILTER (insert_date < batchid) AS oldest
    FROM (SELECT DISTINCT salesid, batchid FROM clean_sales)
    JOIN load_fact_sales ON salesid = sales_id GROUP BY batchid
), offers AS (
    SELECT batchid, 1 AS attempt, 'refused' AS status, n_ids AS n_offered, n_old AS n_clashes,
           oldest AS oldest_clash, batchid - 1 AS stored_through
    FROM drafts WHERE n_old > 0
    UNION ALL
    SELECT batchid, if(n_old > 0, 2, 1), 'published', n_ids - n_old, 0, NULL, batchid FROM drafts
)
SELECT * EXCLUDE (stored_through),
       (SELECT count(*) FROM load_fact_sales WHERE insert_date <= stored_through) AS fact_rows,
       (SELECT coalesce(sum(total_price), 0) FROM load_fact_sales
        WHERE insert_date <= stored_through) AS revenue
FROM offers
