-- The winning row of each product in each batch, with the category name of that time.
-- uses: clean_products
SELECT productid AS product_id, productname AS product_name, price AS product_price,
       categoryid AS category_id,
       (SELECT min(categoryname) FROM raw_categories c
        WHERE c.categoryid = p.categoryid AND c.batchid = p.list_batch) AS category_name,
       modifydate AS modify_datetime, batchid AS insert_date
FROM (
    SELECT *, (SELECT max(batchid) FROM raw_categories c WHERE c.batchid <= w.batchid) AS list_batch
    FROM (
        SELECT DISTINCT ON (productid, batchid) * FROM clean_products
        ORDER BY modifydate DESC NULLS FIRST, productname, price, categoryid
    ) w
) p
