-- uses: product_states, flatten_customer_geography, flatten_employee_geography
WITH arrivals AS (
    SELECT 'dim_product' AS dimension, insert_date AS batchid, product_id AS id,
           [product_name, product_price::TEXT, category_id::TEXT, category_name] AS state
    FROM product_states
    UNION ALL SELECT 'dim_customer', batchid, customer_id, [UNPACK(COLUMNS('customer_.*')::TEXT)]
              FROM flatten_customer_geography
    UNION ALL SELECT 'dim_employee', batchid, employee_id, [UNPACK(COLUMNS('employee_.*')::TEXT)]
              FROM flatten_employee_geography
),
counts AS (
    SELECT dimension, batchid, count(*) FILTER (before IS NULL) AS n_new,
           count(before) FILTER (before IS DISTINCT FROM state) AS n_changed,
           count(*) FILTER (before IS NOT DISTINCT FROM state) AS n_unchanged
    FROM (
        SELECT *, lag(state) OVER (PARTITION BY dimension, id ORDER BY batchid) AS before
        FROM arrivals
    )
    GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT id) FROM arrivals a
           WHERE a.dimension = c.dimension AND a.batchid < c.batchid) - n_changed - n_unchanged
           AS n_absent,
       sum(n_new + if(dimension = 'dim_product', 0, n_changed))
           OVER (PARTITION BY dimension ORDER BY batchid)::BIGINT AS rows_after
FROM counts c
