-- uses: judged_records
SELECT try_cast(fields[1] AS BIGINT) AS categoryid, fields[2] AS categoryname, batchid
FROM judged_records SEMI JOIN chosen_batches USING (batchid) WHERE sound AND source = 'categories'
