-- uses: flatten_customer_geography
SELECT row_number() OVER (ORDER BY batchid, customer_id) AS sk_customer,
       * EXCLUDE (batchid, state), batchid AS start_date,
       lead(batchid, 1, DATE '9999-12-31') OVER history AS end_date,
       lead(batchid) OVER history IS NULL AS is_current
FROM (
    SELECT * FROM (SELECT *, row(*COLUMNS('customer_.*')) AS state FROM flatten_customer_geography)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY batchid)
)
WINDOW history AS (PARTITION BY customer_id ORDER BY batchid)
