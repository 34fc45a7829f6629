-- uses: chosen_batches=discover_batches, filed_facts
SELECT batchid,
       (SELECT count(*) FROM judged_records r WHERE r.batchid = b.batchid AND sound) AS n_staged,
       (SELECT count(*) FROM judged_records r WHERE r.batchid = b.batchid AND NOT sound)
           AS n_quarantined,
       (SELECT count(DISTINCT product_id) FROM product_states WHERE insert_date <= batchid)
           AS product_rows,
       (SELECT count(*) FROM load_dim_customer WHERE start_date <= batchid) AS customer_rows,
       (SELECT count(*) FROM load_dim_employee WHERE start_date <= batchid) AS employee_rows,
       (SELECT count(*) FROM filed_facts WHERE insert_date = batchid) AS facts_added,
       (SELECT coalesce(sum(total_price), 0) FROM filed_facts WHERE insert_date = batchid)
           AS revenue_added
FROM chosen_batches b
