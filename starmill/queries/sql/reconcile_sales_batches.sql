-- uses: loaded_sales
SELECT *, sum(n_loaded) OVER (ORDER BY batchid)::BIGINT AS facts_so_far,
       coalesce(max(batchid) FILTER (n_loaded > 0) OVER (ORDER BY batchid), DATE '1900-01-01')
           AS high_water_mark
FROM (
    SELECT s.batchid, count(*) AS n_delivered,
           count(*) FILTER (s.salesid IS NULL OR bad_date) AS n_set_aside,
           count(*) FILTER (NOT bad_date AND l.batchid < s.batchid) AS n_redelivered,
           count(*) FILTER (NOT bad_date AND l.batchid = s.batchid)
               - count(DISTINCT s.salesid) FILTER (l.batchid = s.batchid) AS n_repeated,
           count(DISTINCT s.salesid) FILTER (l.batchid = s.batchid) AS n_loaded
    FROM dated_sales s LEFT JOIN loaded_sales l ON s.salesid = l.salesid
    GROUP BY s.batchid
)
