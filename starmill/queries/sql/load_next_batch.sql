-- uses: chosen_batches=valid_batches, filed_facts
WITH runs AS (
    SELECT batchid, 'loaded' AS status, batchid AS through FROM chosen_batches
    UNION ALL
    SELECT min(batchid), if(count(*) > 0, 'invalid', 'nothing_pending'), DATE 'infinity'
    FROM validate_csv_records
)
SELECT row_number() OVER (ORDER BY through)::INT AS run_no,
       lag(batchid, 1, DATE '1900-01-01') OVER (ORDER BY through) AS mark, batchid, status,
       (SELECT count(DISTINCT product_id) FROM product_states WHERE insert_date <= through)
           AS product_rows,
       (SELECT count(*) FROM load_dim_customer WHERE start_date <= through) AS customer_rows,
       (SELECT count(*) FROM load_dim_employee WHERE start_date <= through) AS employee_rows,
       (SELECT count(*) FROM filed_facts WHERE insert_date <= through) AS fact_rows,
       (SELECT coalesce(sum(total_price), 0) FROM filed_facts WHERE insert_date <= through)
           AS revenue
FROM runs
