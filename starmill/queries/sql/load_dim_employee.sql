-- uses: flatten_employee_geography
SELECT row_number() OVER (ORDER BY batchid, employee_id) AS sk_employee,
       * EXCLUDE (batchid, state), batchid AS start_date,
       lead(batchid - 1, 1, DATE '9999-12-31') OVER history AS end_date,
       lead(batchid) OVER history IS NULL AS is_current
FROM (
    SELECT * FROM (SELECT *, row(*COLUMNS('employee_.*')) AS state FROM flatten_employee_geography)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY employee_id ORDER BY batchid)
)
WINDOW history AS (PARTITION BY employee_id ORDER BY batchid)
