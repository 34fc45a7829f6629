-- uses: stage_product_files
SELECT * EXCLUDE (path) REPLACE (price::TEXT AS price)
FROM stage_product_files SEMI JOIN chosen_batches USING (batchid)
