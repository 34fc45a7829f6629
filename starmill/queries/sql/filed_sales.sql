-- The sound records of "chosen_batches" in the shape of a raw table, as in all filed_ statements.
-- uses: stage_sales_files
SELECT * EXCLUDE (path) REPLACE (replace(salesdate::TEXT, '-', '') AS salesdate)
FROM stage_sales_files SEMI JOIN chosen_batches USING (batchid)
