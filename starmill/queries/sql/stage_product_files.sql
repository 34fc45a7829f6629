-- uses: judged_records
SELECT try_cast(fields[1] AS BIGINT) AS productid, fields[2] AS productname,
       try_cast(replace(fields[3], ',', '') AS DECIMAL(18, 2)) AS price,
       try_cast(fields[4] AS BIGINT) AS categoryid, fields[5] AS class,
       try_cast(fields[6] AS TIMESTAMP) AS modifydate, fields[7] AS resistant,
       lower(fields[8]) = 'true' AS isallergic, fields[9] AS vitalitydays, batchid, path
FROM judged_records WHERE sound AND source = 'products'
