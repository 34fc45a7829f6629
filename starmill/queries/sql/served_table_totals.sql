-- Leaves out column_names, which the declared schemas state.
-- uses: chosen_batches=discover_batches, filed_facts, load_staging
WITH stages AS (
    FROM (VALUES ('new', DATE '0001-01-01' - 1), ('loaded', DATE '9999-12-31'),
                 ('rolled_back', DATE '2022-10-05')) AS stages (stage, through)
), amounts AS (
    SELECT 'sales' AS table_name, batchid AS held_batch, sum(totalprice) AS amount
    FROM clean_sales GROUP BY ALL
    UNION ALL
    SELECT 'products', batchid, sum(price) FROM clean_products GROUP BY ALL
), contents AS (
    (SELECT DISTINCT ON (stage, table_name) stage, table_name, n_rows,
            if(n_rows > 0, held_batch, NULL) AS day, amount
     FROM stages JOIN load_staging ON batchid <= through
     LEFT JOIN amounts USING (table_name, held_batch) ORDER BY batchid DESC)
    UNION ALL
    (SELECT DISTINCT ON (stage, product_id) stage, 'dim_product', 1, insert_date, product_price
     FROM stages JOIN product_states ON insert_date <= through ORDER BY insert_date DESC)
    UNION ALL
    SELECT stage, 'dim_customer', 1, start_date, NULL
    FROM stages JOIN load_dim_customer ON start_date <= through
    UNION ALL
    SELECT stage, 'dim_employee', 1, start_date, NULL
    FROM stages JOIN load_dim_employee ON start_date <= through
    UNION ALL
    SELECT stage, 'fact_sales', 1, insert_date, total_price
    FROM stages JOIN filed_facts ON insert_date <= through
    UNION ALL
    SELECT stage, 'dim_time', 1, NULL, NULL FROM stages, calendar_days
), names AS (
    SELECT 'stg' AS namespace, replace(source, 'employes', 'employee') AS table_name
    FROM declared_columns
    UNION ALL
    SELECT 'dm', unnest(['dim_time', 'dim_product', 'dim_customer', 'dim_employee', 'fact_sales'])
)
SELECT stage, namespace, table_name, coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
       max(day) AS last_batch, coalesce(sum(amount), 0) AS amount
FROM stages CROSS JOIN names LEFT JOIN contents USING (stage, table_name) GROUP BY ALL
