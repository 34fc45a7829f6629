-- uses: judged_records
SELECT try_cast(fields[1] AS BIGINT) AS countryid, fields[2] AS countryname,
       fields[3] AS countrycode, batchid
FROM judged_records SEMI JOIN chosen_batches USING (batchid) WHERE sound AND source = 'countries'
