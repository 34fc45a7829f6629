-- uses: judged_records
SELECT try_cast(fields[1] AS BIGINT) AS customerid, fields[2] AS firstname,
       fields[3] AS middleinitial, fields[4] AS lastname, try_cast(fields[5] AS BIGINT) AS cityid,
       fields[6] AS address, batchid
FROM judged_records SEMI JOIN chosen_batches USING (batchid) WHERE sound AND source = 'customers'
