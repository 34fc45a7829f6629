-- uses: delivered_values
WITH uses AS (
    SELECT table_name, column_name, target, try_cast(value AS BIGINT) AS id, batchid,
           CASE WHEN table_name = 'raw_sales' THEN DATE '-infinity'
                WHEN table_name = 'raw_products'
                THEN (SELECT max(batchid) FROM raw_categories c WHERE c.batchid <= v.batchid)
                ELSE batchid END AS since
    FROM delivered_values v
    JOIN (VALUES ('raw_sales', 'customerid', 'raw_customers'),
                 ('raw_sales', 'salespersonid', 'raw_employees'),
                 ('raw_sales', 'productid', 'raw_products'),
                 ('raw_customers', 'cityid', 'raw_cities'),
                 ('raw_employees', 'cityid', 'raw_cities'),
                 ('raw_cities', 'countryid', 'raw_countries'),
                 ('raw_products', 'categoryid', 'raw_categories')
    ) AS links (table_name, column_name, target) USING (table_name, column_name)
    WHERE value IS NOT NULL
),
orphans AS (
    SELECT u.table_name, column_name, target, id AS orphan_id, count(*) AS n_rows,
           min(u.batchid) AS first_batch, max(u.batchid) AS last_batch
    FROM uses u ANTI JOIN delivered_rows r
        ON r.table_name = target AND r.key_value = id AND r.batchid BETWEEN since AND u.batchid
    GROUP BY ALL
)
SELECT * EXCLUDE (target),
       (SELECT min(batchid) FROM delivered_rows r
        WHERE r.table_name = target AND key_value = orphan_id AND batchid > first_batch)
           AS arrives_on
FROM orphans
