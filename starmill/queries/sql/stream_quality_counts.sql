-- uses: dated_sales
SELECT batchid, count(*) AS n_rows, count(*) FILTER (salesid IS NULL) AS n_missing_id,
       count(*) FILTER (bad_date) AS n_bad_date,
       count(*) FILTER (coalesce(salesdate, '') = '') AS n_no_date,
       count(productid) FILTER (NOT known) AS n_unknown_product,
       count(*) FILTER (salesid IS NULL OR bad_date) AS n_unusable,
       n_unusable * 200 > n_rows AS alert
FROM (
    SELECT *, EXISTS (SELECT * FROM raw_products p
                      WHERE p.productid = s.productid AND p.batchid <= s.batchid) AS known
    FROM dated_sales s
)
GROUP BY batchid
