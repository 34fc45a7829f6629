-- uses: flatten_employee_geography, loaded_sales
SELECT *, (SELECT count(*) FROM loaded_sales
           WHERE salespersonid = employee_id AND batchid >= missing_since) AS n_sales_since
FROM (
    SELECT *, (SELECT min(batchid) FROM flatten_employee_geography WHERE batchid > last_listed)
              AS missing_since
    FROM (
        SELECT employee_id, min(batchid) AS first_listed, max(batchid) AS last_listed
        FROM flatten_employee_geography GROUP BY employee_id
    )
)
WHERE missing_since IS NOT NULL
