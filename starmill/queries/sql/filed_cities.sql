-- uses: judged_records
SELECT try_cast(fields[1] AS BIGINT) AS cityid, fields[2] AS cityname, fields[3] AS zipcode,
       try_cast(fields[4] AS BIGINT) AS countryid, batchid
FROM judged_records SEMI JOIN chosen_batches USING (batchid) WHERE sound AND source = 'cities'
